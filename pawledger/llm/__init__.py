"""Operators that turn a text corpus into training data for language models.

Package-wide conventions:

- Null text is treated as an empty string. Texts are never truncated.
- Every input row is a separate document, even if its id is null or duplicated.
- Output columns overwrite input columns of the same name. No other column names are reserved.
- Intermediate results are stored under `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
