"""Crawler request-log reports: what to retry and how each host fared per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.functions.text import host_of_url


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id; a line logged twice is the same request."""
    return log.dropDuplicates(["request_id"])


def failed() -> F.Column:
    return F.col("status").isNull() | (F.col("status") != 200)


def retry_list(log: DataFrame) -> DataFrame:
    """URLs whose latest request failed, with attempt and failure counts."""
    req = distinct_requests(log)
    last = F.max_by(
        F.struct("request_id", "requested_at", "status", "error"),
        F.struct("requested_at", "request_id"),
    )
    per_url = req.groupBy("url").agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(failed(), 1)).alias("failures"),
    )
    return per_url.filter(F.col("_last.status").isNull() | (F.col("_last.status") != 200)).select(
        "url",
        F.col("_last.request_id").alias("last_request_id"),
        F.col("_last.requested_at").alias("last_requested_at"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
        "attempts", "failures",
    )


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def host_day_columns(log: DataFrame) -> DataFrame:
    return log.select(
        "request_id", host_of_url(F.col("url")).alias("host"), utc_day(F.col("requested_at")).alias("day"),
        "status", "bytes",
    )


def stats_aggregates() -> list[F.Column]:
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(s == 200, 1)).alias("ok"),
        F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.isNull(), 1)).alias("no_response"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    ]


def stats_by_host_day(log: DataFrame) -> DataFrame:
    """Requests, outcomes and bytes per host and UTC day."""
    return host_day_columns(distinct_requests(log)).groupBy("host", "day").agg(*stats_aggregates())
