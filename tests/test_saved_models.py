"""Models that were saved forecast newer readings as the models in memory would."""

import datetime

import numpy as np

from gridcast.operators.forest import Forest, grow_forest
from gridcast.plans.landing import Landing


def test_a_forest_survives_being_taken_apart():
    dice = np.random.default_rng(4)
    x, y = dice.normal(size=(90, 6)), dice.normal(size=90)
    for depth in (0, 1, 3, 10):
        forest = grow_forest(x, y, n_trees=7, max_depth=depth)
        again = Forest.from_trees(list(forest.trees()), forest.low, forest.high)
        assert again.n_trees == 7 and np.array_equal(again.predict(x), forest.predict(x))
