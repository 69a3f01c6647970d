"""Structured Streaming jobs: the batch operators applied to streams.

Each job takes a streaming DataFrame and output/checkpoint paths, and
returns the started ``StreamingQuery``. Every micro-batch lands exactly once, also
after a restart from the checkpoint: either through the commit log of a Parquet
file sink, or under its ``batch_id``, where a repeated batch replaces its own rows.
"""
