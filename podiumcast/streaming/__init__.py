"""Structured Streaming jobs that incrementally update a table as input files arrive.

Each job processes all available files in micro-batches and returns its table. When rerun with the
same output directory, it resumes from its checkpoint. Late data is always included, so no job sets
a watermark, and no result depends on arrival order or batch boundaries.
"""
