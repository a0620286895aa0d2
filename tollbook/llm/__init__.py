"""Prepare a text corpus for training a language model: filter, deduplicate, format and pack it.

Document operators read the ``doc_id`` and ``text`` columns and share these conventions:

- Null text is treated as empty. Rows without ``doc_id`` are dropped, as they can't be identified.
- Other columns are ignored, regardless of name or content.
- Documents are processed in full. A task holds a few megabytes of text, or one larger document.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
