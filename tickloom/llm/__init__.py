"""Operators that prepare a text corpus for training a language model.

They share these conventions:

- A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as
  an empty string.
- IDs may be duplicated or null. Documents are ordered by ID, nulls last, then by a hash of their
  text. Rows with the same ID and text always get the same result.
- Other columns pass through, except that an output column replaces an input of the same name.
- Operators that compare documents run their first jobs eagerly and store intermediate tables
  under ``spark.checkpoint.dir``, where they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
