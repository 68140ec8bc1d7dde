"""Operators that prepare a text corpus for language-model training: filter, deduplicate, score, encode and pack.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless
of name. Null text is treated as empty, null ids are valid and sort first, duplicate rows each produce their own
result, texts are never truncated, and empty input produces empty output.
"""
