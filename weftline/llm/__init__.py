"""Operators that prepare a text corpus for training a language model.

Documents have ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``; embeddings have ``vec_id``
and ``embedding``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- Rows are ordered by id, nulls last, with a content hash as the tiebreaker, so results do not depend on
  read order. Only packing depends on the input partitioning.
- Each text is processed in full, regardless of length.
- Extra columns are ignored regardless of their names. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
