"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` (bigint), ``text`` and, for source-aware operators,
``source``. Unless an operator documents otherwise:

- each input row produces one output row, including duplicate rows, duplicate IDs and null IDs;
- null text is treated as an empty string, and text is always processed in full, without truncation;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
