"""Preparation of text corpora for training language models: scan, filter, deduplicate, mix, pack and shard.

Unless documented otherwise, each operator reads the columns ``doc_id`` (an integer) and ``text``, and

- a NULL text is treated as empty, and input texts are never truncated;
- a NULL ``doc_id`` is preserved and sorts before all other ids;
- duplicate rows are counted separately and each produces an output row;
- other columns are ignored, regardless of their names;
- an empty input produces an empty result with the usual schema.
"""
