"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction, tokenization and packing.

Nothing else in the library depends on this package. Operators that add columns preserve every input row and column,
except that they overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
