"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a BIGINT ``doc_id`` and a STRING ``text``; some
also read ``lang`` and ``source``. Unless documented otherwise:

- null text is treated as empty, and long texts are never truncated;
- rows with the same ``doc_id`` are assumed to be duplicates and get the same result;
- empty input produces empty output;
- other columns pass through unchanged, unless an output column of the same name overwrites them.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
