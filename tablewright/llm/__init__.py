"""Text corpus preparation for language-model training: filtering, deduplication, archives, token files and batches.

The operators read ``doc_id`` and ``text`` from documents, or ``page_id``, ``url`` and ``html`` from pages. IDs may be
duplicated or missing. Other columns never affect a result, regardless of their names: operators that describe rows drop
them, and operators that filter or rewrite rows pass them through.
"""
