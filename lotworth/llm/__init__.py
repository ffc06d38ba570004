"""Filter, deduplicate, format and shard text corpora for language model training.

A documents table has an integer ``doc_id`` and a string ``text``. Operators that enrich or filter
the table pass extra columns through, overwriting any that share a name with an output column.
Other operators ignore extra columns. Empty input produces empty output. Each operator documents
how it handles nulls and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
