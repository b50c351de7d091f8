"""Text corpus preparation for language models: filtering, deduplication, redaction, tokenization and search.

Nothing else in the library depends on this package. Its operators share these conventions:

- Operators that add columns preserve all input rows and columns. An input column with the same name
  as an output column is overwritten; no other names are reserved.
- Several operators scan their input more than once, so pass a materialized table, not an expensive plan.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
