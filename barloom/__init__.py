"""Price bars and technical indicators on Apache Spark."""

import sys

from pyspark import cloudpickle

from barloom.settings import DAILY, SIX_HOURS, TIMEFRAMES, Periods, Timeframe

__all__ = ["DAILY", "SIX_HOURS", "TIMEFRAMES", "Periods", "Timeframe"]

# Pickle the few NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
