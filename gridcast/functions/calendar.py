"""Calendar parts used as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the six model features, in the order the models and scalers use them.
FEATURES = ["day_of_year", "day_of_week", "month", "week_of_year", "lag_1", "rolling_7"]
CALENDAR = FEATURES[:4]


def calendar_columns(d: Column) -> dict[str, Column]:
    """Day of year (1..366), weekday (Monday 0 .. Sunday 6), month and ISO week."""
    return {
        "day_of_year": F.dayofyear(d),
        "day_of_week": F.weekday(d),
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
    }
