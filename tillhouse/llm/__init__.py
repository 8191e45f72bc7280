"""Operators for preparing training text: filtering, deduplication, tokenization and layout."""

from pyspark import cloudpickle

import tillhouse

# Pickle this library by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(tillhouse)
