"""Text preprocessing for LLM training: filtering, deduplication, decontamination, archives and tokenization.

Document operators read the `doc_id` (integer) and `text` columns. Null text is treated as an empty string. Rows with
null or duplicate IDs are processed normally, and output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
