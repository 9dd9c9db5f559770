"""Operators that turn a raw text corpus into training data for language models.

Document tables have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- empty input gives an empty result with the usual schema;
- extra columns are passed through, but are overwritten by output columns of the same name;
- operators that compare or combine rows drop those with a null id and deduplicate the rest
  by id (see :func:`lotline.llm.grouping.deduplicate_by_key`).
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
