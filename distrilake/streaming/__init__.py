"""Structured Streaming jobs over feeds that arrive as files.

Each job reads a landing folder with a declared schema, deduplicates with a
watermark (so dedup state is bounded), keeps its running results in
checkpointed state and appends them to a Parquet sink, whose commit log
makes the output exactly-once across stops and restarts.  Runs use
``trigger(availableNow=True)``: process what has arrived, then stop.
"""
