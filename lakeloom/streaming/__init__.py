"""Structured Streaming jobs. Each can be stopped at any point and resumes from its checkpoint.

No job sets a watermark: rows arrive days late, and a single far-future timestamp would advance the
watermark past every valid row. State is therefore unbounded and should be stored in RocksDB.
"""
