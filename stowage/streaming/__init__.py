"""Incremental jobs on Structured Streaming.

All jobs keep their progress and state in a checkpoint folder and write each
micro-batch to its own folder of the sink, overwritten if the batch is
replayed after a failure, so a stop and restart neither loses nor repeats
rows.  The sink is an ordinary Parquet table any batch job can read.
"""
