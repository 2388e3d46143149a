"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame with `doc_id` and `text` and add columns to it. Other columns pass through
unchanged, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
