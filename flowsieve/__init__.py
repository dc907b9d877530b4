"""flowsieve: network-flow intrusion analytics on Spark.

Ingest and clean labelled flow records, draw exact stratified and quota
samples, fit scalers, correlation filters and classifiers, score flows in
batch or as uploads stream in, and report confusion matrices, ROC curves,
alerts and model leaderboards as ordinary Spark tables.
"""

import sys


def _ship_by_value() -> None:
    """Serialise this package's functions into Python tasks by value.

    Pandas-backed operators then run on executors that do not have the
    package installed, without shipping files.
    """
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
