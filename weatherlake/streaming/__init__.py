"""Structured Streaming jobs that keep stored tables up to date.

Each job takes a streaming DataFrame and a store and returns a ``DataStreamWriter``; the caller adds
a checkpoint location and a trigger, and starts it. Data can arrive weeks late and must not be dropped,
so no job uses a watermark. The final tables are independent of input order and batch boundaries.
"""
