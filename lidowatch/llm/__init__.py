"""Text corpus preparation for language model training: filtering, deduplication, decontamination and mixing.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Row-level operators preserve all rows and
columns and append their own columns, overwriting any with the same name. Cross-document operators read their input
through ``corpus.deduplicate_documents`` and return narrow tables keyed by ``doc_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
