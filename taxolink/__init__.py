"""Map one code system onto another with Spark: load, match, evaluate, publish."""

import sys

from pyspark import cloudpickle

from taxolink.settings import MatchSettings, QualityGates

__all__ = ["MatchSettings", "QualityGates"]
__version__ = "0.3.0"

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
