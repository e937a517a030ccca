"""timberline: log and metric structuring, enrichment and delivery on Spark.

Operators are ``DataFrame -> DataFrame`` functions built from Column
expressions; jobs in ``timberline.plans`` compose them over landed tables, and
``timberline.streaming`` runs the same logic as Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value in Python UDFs, so the
    executors run them without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
