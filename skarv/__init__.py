"""skarv: review preparation, learning and vertex-centric graph jobs on Apache Spark.

Every operator is a function from DataFrames to DataFrames.  Jobs in
``skarv.plans`` read Parquet tables from a folder and compose operators into
one plan per query, so Catalyst can prune columns, push filters into the scan
and fuse projections before anything is shuffled.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's code with each Python task.

    Functions run by ``mapInPandas`` and ``applyInPandas`` are pickled by
    value, so executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
