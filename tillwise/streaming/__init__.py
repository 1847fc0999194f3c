"""Restartable Structured Streaming jobs that keep tables up to date.

Each job has its own directory for its checkpoint and tables. ``start`` processes the available data
and stops, or keeps running if given a trigger ``interval``; a restart resumes from the checkpoint.
No job sets a watermark, because late data must always be counted. State therefore grows without
bound and is kept on disk in RocksDB.
"""
