"""gridcast: forecasting and anomaly detection for daily metered series on Spark.

Every operator is a function from DataFrame to DataFrame that works for one
series or for many thousands at once, keyed by meter, site or uploaded file.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value inside Python tasks.

    Grouped pandas functions then run on executors that do not have the
    package installed (a cluster would otherwise need ``--py-files``).
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
