"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

* A corpus is a DataFrame with a long ``doc_id`` and a string ``text``. Null text is treated as
  empty, and invalid UTF-8 bytes are treated as U+FFFD.
* Operators read only the columns they name, so extra columns cannot cause name collisions.
  Operators that return documents pass all other columns through unchanged.
* Token ids are encoded as one binary value per row: unsigned 32-bit integers, little-endian.
* Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``.
"""
