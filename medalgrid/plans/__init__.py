"""End-to-end jobs over a folder of ``<table>.parquet`` tables.

Each job takes a session and the folder, reads the tables it needs with their
declared schemas and returns the result as a DataFrame.  Jobs whose purpose is
to produce a table also write it under the shared folder named by
``spark.checkpoint.dir`` (or under ``out_dir``) and return the written copy.
"""
