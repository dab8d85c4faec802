"""Training-data preparation over large text corpora.

Each module holds one operator with its own general interface; `queries` applies them
to the `documents` and `embeddings` tables and returns per-document digests.
"""
