"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`; pages have `page_id`, `url` and `html`.
Unless an operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated, regardless of length.
* IDs may be null or duplicated. Each input row produces one output row, and identical rows get identical results.
* Other columns pass through, but are overwritten if they share a name with an output column.
* Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
