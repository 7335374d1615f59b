"""pulsegrid: service-metric analytics on Spark.

Raw metric samples are cleaned, summarised into hourly windows and daily
rollups, scored for spikes, saturation, level shifts and SLO breaches, and
rendered into short text documents that are embedded, stored and searched
with metadata filters to answer questions in batch.

Every step is a DataFrame transformation; see ``pulsegrid.plans`` for the
runnable jobs and ``pulsegrid.operators`` for the building blocks.
"""

import sys

from pyspark import cloudpickle

from pulsegrid.config import Settings

# Functions and encoders sent to Python workers travel by value, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
