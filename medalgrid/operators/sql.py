"""Ad hoc SQL over the medals table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from medalgrid.operators.search import sort_keys


def run_sql(
    spark: SparkSession,
    medals: DataFrame,
    sql: str,
    args: dict | None = None,
    order_by: str | Column | None = None,
    limit: int | None = None,
    view: str = "Medals",
) -> DataFrame:
    """Register ``medals`` as ``view`` and run the user's SQL.

    Parameters are bound as values (``:name`` markers with ``args``) instead of
    being pasted into the text.  When ``order_by`` is given the result is sorted
    on it with the other columns breaking ties; ``limit`` caps the rows
    where it is given.
    """
    medals.createOrReplaceTempView(view)
    out = spark.sql(sql, args=args) if args else spark.sql(sql)
    if order_by is not None:
        out = out.orderBy(*sort_keys(order_by, out.columns))
    if limit is not None:
        out = out.limit(limit)
    return out
