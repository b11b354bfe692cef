"""Load, monitor and analyse public-tender exports with PySpark."""

import sys

from pyspark import cloudpickle

from tendermill.rules import DateWindow, TenderRules

__all__ = ["DateWindow", "TenderRules"]

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
