"""Corpus preprocessing for language-model training: filter, deduplicate, tokenize, pack, shard.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`. Unless an operator documents
otherwise, null text is treated as empty, ids may be null or duplicated, empty input produces empty
output, and other columns pass through unchanged. Output columns overwrite existing columns of the
same name, as with `withColumn`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
