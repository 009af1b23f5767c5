"""Prepare a text corpus for training language models: score, scan, deduplicate, tokenize and pack it.

Every operator takes documents with at least ``doc_id`` and ``text``, and all follow these rules:

- Null text is treated as empty. Operators that rewrite text preserve nulls.
- Every input row gets a result, including duplicates and rows with a null id. Ids may be numeric or strings.
- Extra columns may have any name. Reports ignore them; filters and text transforms pass them through.
- An empty input produces an empty result with the usual schema.
- Texts are never truncated. The only length limit is that each text must fit in a task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
