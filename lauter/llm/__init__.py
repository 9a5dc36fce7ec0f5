"""Prepare a text corpus for language model training: filtering, deduplication, scoring and mixing.

Documents are rows with an integer `doc_id` and a `text` column. Other columns are passed through.
A column added by an operator overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
