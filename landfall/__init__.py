"""Hourly CSV snapshots of relational tables, and the jobs that validate and process them."""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python functions that run in tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
