"""Operators that turn raw documents into training data for language models.

Each operator reads only the columns it declares, so extra columns never cause name collisions. Null text is
treated as empty, long texts are never truncated, and an empty input produces an empty result.

Row-wise operators return one output row per input row, including rows with null or duplicate ids. Cross-document
operators identify documents by ``doc_id``: see :func:`callcast.llm.tables.deduplicate_by_id`.
"""
