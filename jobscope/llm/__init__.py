"""Operators that prepare documents as training data for language models.

Each module holds one operator: a function over a DataFrame of documents with
at least ``doc_id`` and ``text``.  Other columns are ignored, so they may have
any name.  A null text counts as an empty one unless a docstring says
otherwise, and a row whose ``doc_id`` is null or repeated is treated as a row
of its own wherever the work is per row.  :mod:`jobscope.llm.queries` applies
the operators to a folder of tables.
"""
