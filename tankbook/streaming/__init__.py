"""Structured Streaming jobs. Each takes streaming DataFrames and returns its running query.

No job uses a watermark, so late invoices are never dropped. Incremental writes are tagged with
their micro-batch, so a batch that Spark replays after a restart isn't counted twice.
"""
