"""Text corpus preparation for language model training: archives, filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this subpackage. Its operators read documents from the columns
``doc_id`` and ``text``, and web pages from ``page_id``, ``url`` and ``html``.
"""
