"""Prepare text corpora for training language models: filter, score, mix, pack and search.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Null text is treated
as empty, and invalid UTF-8 bytes as replacement characters. Other columns are ignored regardless
of their names, and operators that return documents pass them through unchanged.
"""
