"""Predict batch job failures from early telemetry."""

import sys

from pyspark import cloudpickle

from jobaugur.settings import DEFAULT_RULES, Boosting, Rules, load_rules

__all__ = ["DEFAULT_RULES", "Boosting", "Rules", "load_rules"]

# Pickle the Python helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
