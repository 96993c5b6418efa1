"""Weekly profit and inventory reporting for multiple online stores, built on Spark."""

import sys

from pyspark import cloudpickle

from weekbook.rules import CURRENT_RULES, LEGACY_RULES, PriceBand, Rules
from weekbook.session import build_session

__all__ = ["CURRENT_RULES", "LEGACY_RULES", "PriceBand", "Rules", "build_session"]

# Pickle by value so that the few Python functions that run on executors are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
