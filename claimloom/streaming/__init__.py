"""Structured Streaming jobs that incrementally update tables as records, changes and files arrive.

Each job stores its tables and checkpoint under one location, and resumes from there on restart
without losing or duplicating rows. Claims can arrive months late, so no job sets a watermark:
results do not depend on arrival order or batching, and state is stored on disk in RocksDB.
"""
