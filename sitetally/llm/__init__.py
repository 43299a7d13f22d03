"""Text corpus preprocessing for language model training. See README.md in this package.

Conventions shared by all operators:

- `docs` has a string column `text` and, where rows need an identifier, a `doc_id` column.
- Operators that pass input columns through do so regardless of their names, except that an output
  column overwrites an input column of the same name.
- A *word* is a token delimited by ASCII whitespace, unless an operator says otherwise.
- Multi-pass operators run eagerly and write intermediate results to the session's checkpoint
  directory. They may scan `docs` more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
