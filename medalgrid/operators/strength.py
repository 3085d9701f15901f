"""Strength of nations, learned from the order in which they finish.

Each nation i has a number x(i). An award scores x(i) minus the logarithm of the summed
exp(x) over the awards of its event with the same or a larger place: how well the
strengths explain that this nation came first among those left. Half the squared size of
all x is taken off the sum of scores, so every nation has exactly one finite value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.operators.feed import valid_place
from medalgrid.session import broadcast_if_small, cut_lineage


def _contests(counted: DataFrame, nations: DataFrame) -> DataFrame:
    """One row per event in which more than one nation competes: its awards, counted by place and nation.

    However many awards an event has, the row holds each nation three times at most.
    """
    numbered = counted.where("event_id IS NOT NULL").join(broadcast_if_small(nations.select("nation", "at")), "nation")
    awards = F.collect_list(F.struct("place", "at", "n")).alias("awards")
    return numbered.groupBy("event_id").agg(awards, F.min("at").alias("a"), F.max("at").alias("b")).where("a <> b").select("awards")


def _best_value(won: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The x at which ``won - against * exp(x) - x`` is zero.

    With u = against * exp(x) this reads u + ln(u) = won + ln(against), which Newton's
    method solves to full precision in a few steps from either side.
    """
    target = won + np.log(against)
    u = np.where(target > 1, target - np.log(np.maximum(target, 1)), np.exp(np.minimum(target, 1)))
    for _ in range(8):
        u *= (1 + target - np.log(u)) / (1 + u)
    return np.log(u) - np.log(against)


def _by_nation(rows: DataFrame, size: int) -> np.ndarray:
    """Sums of ``n`` by nation number."""
    sums = rows.groupBy("at").agg(F.sum("n").cast("double").alias("n")).toArrow()
    result = np.zeros(size)
    result[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return result


def _pressure(contests: DataFrame, strength: np.ndarray) -> np.ndarray:
    """Per nation, the summed 1 / (total strength) of all choices it was part of."""
    shared = contests.sparkSession.sparkContext.broadcast(strength)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        against = np.zeros(len(shared.value))
        for batch in batches:
            awards = batch.column("awards")
            place, at, n = (awards.flatten().field(k).to_numpy() for k in range(3))
            slot = np.repeat(np.arange(len(awards)), awards.value_lengths().to_numpy()) * 3 + place - 1
            mass, times = (np.bincount(slot, of, 3 * len(awards)).reshape(-1, 3) for of in (n * shared.value[at], n))
            left = mass[:, ::-1].cumsum(axis=1)[:, ::-1]
            shares = np.divide(times, left, out=np.zeros_like(left), where=times > 0).cumsum(axis=1)
            against += np.bincount(at, n * shares.ravel()[slot], len(against))
        met = np.flatnonzero(against)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(against[met])], names=["at", "n"])

    against = _by_nation(contests.mapInArrow(run, "at long, n double"), len(strength))
    shared.destroy()
    return against


def nation_strength(award_rows: DataFrame, tolerance: float = 2e-4) -> DataFrame:
    """``nation``, ``awards`` and ``strength`` = exp(x), each x within ``tolerance`` of the exact value.

    Repeated rows count once; rows without a nation or with a place outside 1..3 are left out.
    Nations that never met another have strength 1.

    Every round improves all nations at once against the others' last values, and goes on
    a little in the direction of the last step while that helps. The penalty makes the
    distance to the solution at most the length of the gradient, which ends the rounds.
    A round reads the events where they are: only one number per nation travels.
    """
    clean = award_rows.where(valid_place() & F.col("nation").isNotNull()).distinct()
    counted = cut_lineage(clean.groupBy("event_id", F.col("place").cast("long").alias("place"), "nation").agg(F.count("*").alias("n")))
    number = F.row_number().over(Window.orderBy("nation")).cast("long") - 1
    nations = cut_lineage(counted.groupBy("nation").agg(F.sum("n").alias("awards")).withColumn("at", number))
    contests = cut_lineage(_contests(counted, nations))
    won = _by_nation(contests.select(F.inline("awards")), nations.count())
    met = np.flatnonzero(won)
    won, strength = won[met], np.ones(len(won))
    x, y = np.zeros(len(met)), np.zeros(len(met))
    momentum = 0
    while len(met):
        strength[met] = np.exp(y)
        against = _pressure(contests, strength)[met]
        if np.linalg.norm(won - against * np.exp(y) - y) <= tolerance:
            break
        better = _best_value(won, against)
        momentum = 0 if won @ ((y - better) * (better - x)) > 0 else momentum + 1
        # Scores depend on differences only, so the penalty is smallest around a mean of zero.
        better -= better.mean()
        x, y = better, better + momentum / (momentum + 3) * (better - x)
    found = pa.table({"at": np.arange(len(strength)), "strength": strength})
    strengths = award_rows.sparkSession.createDataFrame(found, "at long, strength double")
    return nations.join(strengths, "at").select("nation", "awards", "strength")
