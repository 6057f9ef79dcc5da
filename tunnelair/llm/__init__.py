"""Operators that turn crawled documents into training data for language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. Code that runs inside tasks
is pickled by value, so executors need the third-party libraries but not this package.
"""

from pyspark import cloudpickle

import tunnelair

cloudpickle.register_pickle_by_value(tunnelair)
