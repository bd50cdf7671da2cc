"""Text corpus preprocessing for language model training.

*Documents* are rows with an integer `doc_id` and a `text` column. There are two kinds of operator:

- Per-document operators add one struct column and preserve all rows and columns. An existing
  column with the same name is replaced.
- Cross-document operators return one row per `doc_id`, with only their own output columns. They
  deduplicate their input with `corpus.deduplicate_by_id`.

Nothing else in the library imports this package.
"""

import sys

from epipanel.session import register_module_by_value

register_module_by_value(sys.modules[__name__])
