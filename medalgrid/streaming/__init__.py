"""Structured Streaming versions of the incremental jobs.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint folder and writes either through Spark's exactly-once file sink
or through ``foreachBatch`` merges into keyed stores that make a replayed
micro-batch a no-op.  Stopping a job and starting it again with the same
checkpoint resumes where it left off without losing or doubling input.
"""
