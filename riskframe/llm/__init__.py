"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Documents are rows with `doc_id` and `text` columns. The rest of the library does not depend on this package.
"""
