"""Operators that turn a table of documents into training data for language models.

They read the columns doc_id (an integer) and text. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Each input row produces one output row. Duplicate rows and duplicate or null ids get no special handling.
- Other columns are ignored regardless of their names, and filters pass them through unchanged.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
