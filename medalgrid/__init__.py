"""medalgrid: competition-results analytics on Spark.

Turns crawled result pages and exported result feeds into a podium table and
answers searches, rankings and data-quality reports over it.  Every job is a
DataFrame function built from Spark's own operators, so the same code runs on a
laptop session and on a cluster.

Layout:
    sources     reading and writing tables (Parquet, JSON lines, CSV, HTML files)
    functions   column expressions shared by the jobs (term matching, markup cutting)
    operators   DataFrame-in, DataFrame-out building blocks
    plans       end-to-end jobs over a folder of tables, one per named query
    streaming   Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
