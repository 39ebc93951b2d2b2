"""Text corpus preprocessing for language model training.

The operators extract, filter, deduplicate and mix documents. Each takes and returns DataFrames, and
documents how it handles nulls, empty texts, ties and duplicate rows. For all operators:

- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not read may have any name. When input columns are passed through,
  an output column overwrites an input column of the same name.
- Intermediate tables are checkpointed under `spark.checkpoint.dir`, so they survive executor loss.
"""

from pyspark import cloudpickle

import fareledger

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(fareledger)
