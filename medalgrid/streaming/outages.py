"""Alerts for URLs that fail for a whole day, raised while the request log streams in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medalgrid.operators.fetchlog import failed
from medalgrid.sources.store import BatchFolders

REQUESTS = "request_id bigint, url string, requested_at timestamp, status int"
ALERTS = "url string, first_request_id bigint, started_at timestamp, failures bigint"


def _micros(column: str) -> Column:
    return F.unix_micros(column)


def outages(requests: DataFrame, patience_hours: int = 24) -> DataFrame:
    """Every outage in ``requests``: its first failure, ``failures`` and whether the URL ``recovered`` in time.

    An outage starts at a failure that is its URL's first request or follows a success.
    """
    in_order = Window.partitionBy("url").orderBy("requested_at", "request_id")
    first = F.struct("requested_at", "request_id")
    starts = failed() & F.coalesce(F.lag(~failed()).over(in_order), F.lit(True))
    marked = requests.withColumn("first", F.when(starts, first))
    runs = marked.withColumn("first", F.last("first", ignorenulls=True).over(in_order)).where("first IS NOT NULL")
    in_time = _micros("requested_at") - _micros("first.requested_at") <= patience_hours * 3_600_000_000
    return runs.groupBy("url", "first").agg(
        F.count_if(failed() & in_time).alias("failures"), F.bool_or(~failed() & in_time).alias("recovered")
    )


class OutageWatch:
    """Decides each outage once, as soon as a later request shows that its time is over.

    Requests must arrive in time order, in any batches. Between batches only the requests
    of the last ``patience_hours`` are kept, and each URL's last one before them. Every
    batch writes what it keeps and its alerts to folders of its own, so repeating a batch
    after a stop replaces them and no alert is lost or doubled.
    """

    def __init__(self, spark: SparkSession, root: str, patience_hours: int = 24):
        self.spark, self.hours = spark, patience_hours
        self.kept = BatchFolders(spark, root + "/requests")
        self.raised = BatchFolders(spark, root + "/alerts")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["request_id", "url", "requested_at", "status"]
        kept = self.kept.read_batch(batch_id - 1, REQUESTS) if batch_id else self.spark.createDataFrame([], REQUESTS)
        requests = kept.unionByName(batch.select(*columns)).distinct().persist()
        try:
            newest = F.max(_micros("requested_at"))
            before, now = kept.agg(newest).first()[0], requests.agg(newest).first()[0]
            wait = self.hours * 3_600_000_000
            start = _micros("first.requested_at")
            due = start < F.lit(now) - wait
            if before is not None:
                due &= start >= before - wait
            alerts = outages(requests, self.hours).where(due & ~F.col("recovered"))
            self.raised.write(alerts.select(
                "url", F.col("first.request_id").alias("first_request_id"), F.col("first.requested_at").alias("started_at"), "failures"
            ), batch_id)
            recent = _micros("requested_at") >= F.lit(now) - wait
            last = requests.where(~recent).groupBy("url").agg(F.max_by(F.struct(*columns), F.struct("requested_at", "request_id")).alias("last"))
            self.kept.write(requests.where(recent).unionByName(last.select("last.*")), batch_id)
        finally:
            requests.unpersist()

    def alerts(self) -> DataFrame:
        raised = self.raised.read()
        if raised is None:
            return self.spark.createDataFrame([], ALERTS)
        return raised.select("url", "first_request_id", "started_at", "failures")
