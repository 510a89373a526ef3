"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and null ids sort last;
- each row is a separate document, even if its id is duplicated;
- empty input produces an empty result with the usual schema;
- operators that add columns overwrite input columns of the same name and preserve the rest,
  while operators that produce new rows ignore any extra input columns;
- texts are never truncated, so a task needs enough memory for a few copies of the longest one.

Several operators scan their input more than once, so it should be a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
