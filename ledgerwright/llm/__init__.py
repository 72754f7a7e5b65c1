"""Corpus preparation for language-model training: cleaning, deduplication, mixing, tokenization.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as empty, and each text is always processed in full;
- a null ``doc_id`` is a valid id and sorts first;
- extra columns are ignored, or passed through by operators that return documents, regardless of
  their names; an input column with the same name as an added column is overwritten;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
