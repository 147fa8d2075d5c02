"""Load YAML documents into tables, then query and maintain a film catalog, all on Spark."""

import sys

from pyspark import cloudpickle

from reelframe.catalog import Catalog
from reelframe.session import build_session

__all__ = ["Catalog", "build_session"]

# Pickle the few helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
