"""Random-forest regression per series.

MLlib trains one forest per call, which does not fit thousands of small
per-series forests.  Here every series' forest is grown inside one grouped
pandas task: bootstrap samples, all features considered at each split,
variance-reduction splits between any two different values of a feature, grown
level by level for all trees at once.  Each leaf predicts the mean of its bootstrap
targets, so every prediction lies within the training range, and a fixed seed
makes the forest repeat exactly.

The same task predicts the holdout one step ahead and rolls the seven-day
forecast forward, so each forest is trained once and used for both.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.calendar import CALENDAR

N_TREES = 200
MAX_DEPTH = 10
SEED = 42


class Forest:
    """Trees stored as flat node arrays; node ``t`` is the root of tree ``t``, unless ``roots`` says otherwise.

    ``low`` and ``high`` are the smallest and largest training target.
    """

    def __init__(self, feature, threshold, left, value, n_trees, low, high, roots=None):
        self.feature = feature
        self.threshold = threshold
        self.left = left
        self.value = value
        self.n_trees = n_trees
        self.low, self.high = low, high
        self.roots = np.arange(n_trees) if roots is None else roots

    def trees(self):
        """Each tree as the features of its nodes (-1: a leaf) and their numbers, a threshold or a leaf's value.

        Nodes are in order of their depth, so the children of the i-th inner node are nodes 2i + 1 and 2i + 2.
        """
        tree = np.arange(self.n_trees)
        inner = np.flatnonzero(self.feature >= 0)
        while len(tree) < len(self.feature):
            # Children follow in the order of their parents.
            known = inner[(len(tree) - self.n_trees) // 2 :]
            tree = np.append(tree, np.repeat(tree[known[known < len(tree)]], 2))
        number = np.where(self.feature >= 0, self.threshold, self.value)
        order = np.argsort(tree, kind="stable")
        ends = np.cumsum(np.bincount(tree))[:-1]
        return zip(np.split(self.feature[order], ends), np.split(number[order], ends), strict=True)

    @classmethod
    def from_trees(cls, trees, low, high) -> Forest:
        """The forest that ``trees`` were taken from."""
        sizes = np.array([len(feature) for feature, _ in trees])
        roots = np.cumsum(sizes) - sizes
        left = [root + 2 * np.cumsum(feature >= 0) - 1 for root, (feature, _) in zip(roots, trees)]
        feature, number = (np.concatenate(x) for x in zip(*trees))
        return cls(feature, number, np.concatenate(left), number, len(trees), low, high, roots)

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=np.float64)
        if x.ndim == 1:
            x = x[None, :]
        m = len(x)
        node = np.repeat(self.roots, m)
        row = np.tile(np.arange(m), self.n_trees)
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            idx = np.nonzero(inner)[0]
            go_left = x[row[idx], f[idx]] <= self.threshold[node[idx]]
            node[idx] = self.left[node[idx]] + np.where(go_left, 0, 1)
        # A mean of means can leave the range of its targets in the last digit.
        return np.clip(self.value[node].reshape(self.n_trees, m).mean(axis=0), self.low, self.high)


def grow_forest(
    x: np.ndarray, y: np.ndarray, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> Forest:
    """Grow ``n_trees`` regression trees on bootstrap samples of ``(x, y)``.

    For each feature, all (tree, row) pairs are kept in order of their node and
    value.  Running sums along that order give the gain of every cut between two
    different values, and dividing a node keeps the order, so pairs are sorted once.
    """
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, p = x.shape
    low, high = float(y.min()), float(y.max())
    rng = np.random.default_rng(seed)
    # Bootstrap: (tree, row, count) for every row drawn at least once.
    counts = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(n_trees)])
    pt, pi = np.nonzero(counts)
    centre = float(y.mean())
    pw = counts[pt, pi].astype(np.float64)
    py = pw * (y[pi] - centre)
    orders = [np.lexsort((x[pi, f], pt)) for f in range(p)]
    least_gain = 1e-12 * float(((y - centre) ** 2).sum())

    cap = n_trees + 2 * len(pw)
    feature = np.full(cap, -1, dtype=np.int64)
    threshold, value = np.zeros(cap), np.zeros(cap)
    left = np.zeros(cap, dtype=np.int64)
    n_nodes = n_trees
    nodes = np.arange(n_trees)
    sizes = np.bincount(pt, minlength=n_trees)

    for depth in range(max_depth + 1):
        # Every order has the pairs of a node in the same stretch.
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(nodes)), sizes)
        sw, sy = np.add.reduceat(pw[orders[0]], starts), np.add.reduceat(py[orders[0]], starts)
        value[nodes] = centre + sy / sw
        if depth == max_depth or low == high:
            break
        best_gain = np.full(len(nodes), least_gain)
        best_f = np.full(len(nodes), -1)
        best_t = np.zeros(len(nodes))
        for f, order in enumerate(orders):
            v, w, wy = x[pi[order], f], pw[order], py[order]
            at = np.flatnonzero((v[1:] > v[:-1]) & (owner[1:] == owner[:-1]))
            if not len(at):
                continue
            own = owner[at]
            lw, ly = np.cumsum(w), np.cumsum(wy)
            lw, ly = lw[at] - (lw - w)[starts][own], ly[at] - (ly - wy)[starts][own]
            gain = ly**2 / lw + (sy[own] - ly) ** 2 / (sw[own] - lw) - (sy**2 / sw)[own]
            heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            top = np.full(len(nodes), -np.inf)
            top[own[heads]] = np.maximum.reduceat(gain, heads)
            tops = np.flatnonzero(gain == top[own])
            found, first = np.unique(own[tops], return_index=True)
            better = top[found] > best_gain[found]
            found, first = found[better], tops[first[better]]
            best_gain[found], best_f[found], best_t[found] = top[found], f, v[at[first]]
        split = best_f >= 0
        if not split.any():
            break
        k = int(split.sum())
        children = n_nodes + 2 * np.arange(k)
        feature[nodes[split]], threshold[nodes[split]], left[nodes[split]] = best_f[split], best_t[split], children
        n_nodes += 2 * k
        # Pairs of divided nodes move to their children, in unchanged order; the others are done.
        keep = split[owner]
        place = (np.cumsum(split) - 1)[owner[keep]]
        chosen = owner[keep]
        for f, order in enumerate(orders):
            live = order[keep]
            right = x[pi[live], best_f[chosen]] > best_t[chosen]
            n_right = np.bincount(place, right, k).astype(np.int64)
            n_left = np.bincount(place, minlength=k) - n_right
            to_left = np.cumsum(~right) - 1 + (np.cumsum(n_right) - n_right)[place]
            to_right = np.cumsum(right) - 1 + np.cumsum(n_left)[place]
            orders[f] = np.empty_like(live)
            orders[f][np.where(right, to_right, to_left)] = live
        nodes = np.stack([children, children + 1], axis=1).ravel()
        sizes = np.stack([n_left, n_right], axis=1).ravel()
    return Forest(feature[:n_nodes], threshold[:n_nodes], left[:n_nodes], value[:n_nodes], n_trees, low, high)


def roll_forward(forest: Forest, calendar, mean, scale, buffer) -> list[float]:
    """Forecast one day per row of ``calendar``, each from the forecasts before it; ``buffer`` has the last readings."""
    buffer, days = list(buffer), []
    for day in calendar:
        features = np.array([*day, buffer[-1], float(np.mean(buffer))], dtype=np.float64)
        days.append(float(forest.predict((features - mean) / scale)[0]))
        buffer = buffer[1:] + days[-1:]
    return days


TREE = "tree int, feature array<tinyint>, number array<double>, low double, high double"


def _fields(df: DataFrame, keys: Sequence[str]) -> str:
    return "".join(f"{k} {df.schema[k].dataType.simpleString()}, " for k in keys)


def train_trees(
    rows: DataFrame, keys: Sequence[str], n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DataFrame:
    """The forest of each key as a table with a row per tree, to be written and used later."""
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf.sort_values("fpos")
        forest = grow_forest(np.stack(train["z"].to_numpy()), train["value"].to_numpy(), n_trees, max_depth, seed)
        made = [(i, f.astype(np.int8), x, forest.low, forest.high) for i, (f, x) in enumerate(forest.trees())]
        out = pd.DataFrame(made, columns=["tree", "feature", "number", "low", "high"])
        for i, k in enumerate(keys):
            out.insert(i, k, pdf[k].iloc[0])
        return out

    train = rows.where("is_train").select(*keys, "fpos", "z", "value")
    return train.groupBy(*keys).applyInPandas(run, _fields(rows, keys) + TREE)


def fitted_range(trees: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of training rows of each key, and the range of what its written trees say about them."""
    keys = list(keys)

    def run(pdf: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        forest = Forest.from_trees(list(zip(pdf["feature"], pdf["number"])), pdf["low"].iloc[0], pdf["high"].iloc[0])
        fit = forest.predict(np.stack(train["z"].to_numpy()))
        made = {"train_rows": [len(train)], "min_fit": [fit.min()], "max_fit": [fit.max()]}
        return pd.DataFrame({**{k: pdf[k].iloc[:1].to_numpy() for k in keys}, **made})

    grouped = trees.groupBy(*keys).cogroup(rows.where("is_train").select(*keys, "z").groupBy(*keys))
    return grouped.applyInPandas(run, _fields(trees, keys) + "train_rows bigint, min_fit double, max_fit double")


def forecast_from_trees(trees: DataFrame, future: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast with written trees alone; ``future`` is as for ``forest_outputs``.  One row per key and step."""
    keys = list(keys)
    calendar = F.array(*[F.col(c).cast("double") for c in CALENDAR])

    def run(pdf: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("step")
        if pdf.empty or days.empty:
            return pd.DataFrame({c: [] for c in [*keys, "step", "forecast"]})
        forest = Forest.from_trees(list(zip(pdf["feature"], pdf["number"])), pdf["low"].iloc[0], pdf["high"].iloc[0])
        first = days.iloc[0]
        made = roll_forward(forest, days["calendar"], first["mean"], first["scale"], first["buffer"])
        return pd.DataFrame({**{k: days[k].to_numpy() for k in keys}, "step": days["step"].to_numpy(), "forecast": made})

    days = future.select(*keys, "step", calendar.alias("calendar"), "mean", "scale", "buffer")
    grouped = trees.groupBy(*keys).cogroup(days.groupBy(*keys))
    return grouped.applyInPandas(run, _fields(trees, keys) + "step int, forecast double")


def forest_outputs(
    rows: DataFrame,
    future: DataFrame,
    keys: Sequence[str],
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Train one forest per key and emit its fit summary, holdout and forecast.

    ``rows``: scaled feature rows (``fpos``, ``is_train``, ``z``, ``value``).
    ``future``: one row per key and step with the four calendar features, the
    scaler (``mean``, ``scale``), the seed ``buffer`` and ``last_value``.
    Output rows have ``kind`` 'fit', 'holdout' or 'forecast'.
    """
    keys = list(keys)
    key_fields = [rows.schema[k] for k in keys]
    a = rows.select(
        *keys, F.lit("row").alias("kind"), "fpos", "is_train", "z", "value",
        F.lit(None).cast("int").alias("step"), F.lit(None).cast("array<double>").alias("cal"),
        F.lit(None).cast("array<double>").alias("mean"), F.lit(None).cast("array<double>").alias("scale"),
        F.lit(None).cast("array<double>").alias("buffer"), F.lit(None).cast("double").alias("last_value"),
    )
    b = future.select(
        *keys, F.lit("future").alias("kind"), F.lit(None).cast("bigint").alias("fpos"),
        F.lit(None).cast("boolean").alias("is_train"), F.lit(None).cast("array<double>").alias("z"),
        F.lit(None).cast("double").alias("value"), "step",
        F.array(*[F.col(c).cast("double") for c in ["day_of_year", "day_of_week", "month", "week_of_year"]]).alias("cal"),
        "mean", "scale", "buffer", "last_value",
    )
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("kind", T.StringType()),
            T.StructField("fpos", T.LongType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("predicted", T.DoubleType()),
            T.StructField("train_rows", T.LongType()),
            T.StructField("min_fit", T.DoubleType()),
            T.StructField("max_fit", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        data = pdf[pdf["kind"] == "row"]
        fut = pdf[pdf["kind"] == "future"].sort_values("step")
        train = data[data["is_train"].astype(bool)].sort_values("fpos")
        test = data[~data["is_train"].astype(bool)].sort_values("fpos")
        out = []
        if len(train) == 0:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        xt = np.stack(train["z"].to_numpy())
        forest = grow_forest(xt, train["value"].to_numpy(), n_trees, max_depth, seed)
        fit = forest.predict(xt)
        out.append(("fit", None, None, None, len(train), float(fit.min()), float(fit.max())))
        if len(test):
            pred = forest.predict(np.stack(test["z"].to_numpy()))
            out += [("holdout", int(f), None, float(v), None, None, None) for f, v in zip(test["fpos"], pred)]
        if len(fut):
            first = fut.iloc[0]
            days = roll_forward(forest, fut["cal"], first["mean"], first["scale"], first["buffer"])
            out += [("forecast", None, int(i), v, None, None, None) for i, v in zip(fut["step"], days)]
        res = pd.DataFrame(out, columns=["kind", "fpos", "step", "predicted", "train_rows", "min_fit", "max_fit"])
        for k, v in key_vals.items():
            res.insert(0, k, v)
        return res[[f.name for f in schema.fields]].astype({"fpos": "Int64", "step": "Int32", "train_rows": "Int64"})

    return a.unionByName(b).groupBy(*keys).applyInPandas(run, schema)
