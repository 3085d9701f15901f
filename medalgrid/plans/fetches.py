"""Jobs over the crawler request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalgrid.operators import fetchlog
from medalgrid.plans.common import load


def fetch_retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs whose most recent request failed."""
    return fetchlog.retry_list(load(spark, tables_dir, "fetch_log"))


def fetch_stats_by_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request, failure and volume counts per host."""
    return fetchlog.stats_by_host_day(load(spark, tables_dir, "fetch_log"))


FETCH_RETRY_LIST_SQL = """
WITH r AS (SELECT DISTINCT * FROM fetch_log),
l AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, request_id DESC) AS n FROM r),
c AS (SELECT url, count(DISTINCT request_id) AS attempts,
        count(DISTINCT request_id) FILTER (WHERE status IS NULL OR status <> 200) AS failures FROM r GROUP BY url)
SELECT l.url, request_id AS last_request_id, requested_at AS last_requested_at, status AS last_status,
  error AS last_error, attempts, failures
FROM l JOIN c USING (url) WHERE n = 1 AND (status IS NULL OR status <> 200)
"""

FETCH_STATS_BY_HOST_DAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM fetch_log)
SELECT split_part(split_part(url, '://', 2), '/', 1) AS host, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT request_id) AS requests,
  count(*) FILTER (WHERE status = 200) AS ok,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status IS NULL) AS no_response,
  coalesce(sum(bytes), 0) AS bytes
FROM r GROUP BY 1, 2
"""
