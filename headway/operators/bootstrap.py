"""Bootstrap intervals and ranks of group means, with whole trips as the unit that is drawn.

Stops of one trip share their delay, so trips are redrawn, not records. How
often a trip counts in a replicate is a Poisson number that follows from a
hash of trip and replicate. All replicates therefore come from one pass, in
any order and on any layout, and are added up like ordinary sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIP = ("calendar_date", "route_variant", "trip_code")
PARTS = 16  # a group's trips are spread over so many tasks at most
CHUNK = 1024
# How often a trip is drawn, by 16 random bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def poisson_draws(unit: np.ndarray, replicates: int) -> np.ndarray:
    """For each unit, given by a hash, how often it counts in each replicate: on average once."""
    steps = np.arange(1, -(-replicates // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = unit.astype(np.uint64)[:, None] + steps
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return DRAWS[(x ^ (x >> np.uint64(31))).view(np.uint16)[:, :replicates]]


def _totals(batches: Iterator[pa.RecordBatch], replicates: int) -> Iterator[pa.RecordBatch]:
    """Adds up the trips of each group, first as they are and then as redrawn; a task's rows come sorted by group."""
    held: list[tuple] = []

    def rows() -> pa.RecordBatch:
        names, trips, sums, counts = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(trips, pa.int64()),
                                           *(pa.array([a.tobytes() for a in c], pa.binary()) for c in (sums, counts))],
                                          names=["group", "trips", "sums", "counts"])

    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            part = batch.slice(start, CHUNK)
            group = part.column("group").to_pylist()
            draws = np.ones((len(part), 1 + replicates))
            draws[:, 1:] = poisson_draws(part.column("trip").to_numpy(), replicates)
            first = [i for i, name in enumerate(group) if i == 0 or name != group[i - 1]]
            sums, counts = (np.add.reduceat(draws * part.column(c).to_numpy()[:, None], first) for c in ("delay", "n"))
            for i, trips, s, n in zip(first, np.diff([*first, len(part)]).tolist(), sums, counts):
                if held and held[-1][0] == group[i]:
                    held[-1] = (group[i], held[-1][1] + trips, held[-1][2] + s, held[-1][3] + n)
                else:
                    held.append((group[i], trips, s, n))
            if len(held) > CHUNK:
                last = held.pop()
                yield rows()
                held = [last]
    if held:
        yield rows()


def bootstrap_means(df: DataFrame, by: str = "route", delay: str = "lateness_minutes", trip: Sequence[str] = TRIP,
                    replicates: int = 1000, seed: int = 42) -> DataFrame:
    """The mean delay of each group, and its mean in every replicate.

    Returns the group, ``trips``, ``rows``, ``mean_delay`` and ``means`` (as
    many 64-bit floats as replicates). Rows with a NULL group, delay or trip
    are left out. A replicate that draws none of a group's trips keeps the
    group's mean.
    """
    known = df.dropna(subset=[by, delay, *trip])
    trips = known.groupBy(by, *trip).agg(F.sum(delay).alias("delay"), F.count("*").cast("double").alias("n"))
    named = trips.select(F.col(by).alias("group"), F.xxhash64(F.lit(seed), *trip).alias("trip"), "delay", "n")
    spread = named.repartition("group", F.pmod("trip", F.lit(PARTS))).sortWithinPartitions("group")
    schema = "group string, trips long, sums binary, counts binary"
    drawn = spread.mapInArrow(lambda batches: _totals(batches, replicates), schema)

    def add(rows: pa.Table) -> pa.Table:  # at most PARTS rows
        sums, counts = (np.sum([np.frombuffer(x.as_buffer()) for x in rows[c]], axis=0) for c in ("sums", "counts"))
        return pa.table({"group": rows["group"][:1], "trips": pa.array([sum(rows["trips"].to_pylist())], pa.int64()),
                         "sums": pa.array([sums.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, mean_delay, means = [], [], []
            for s, n in zip(batch.column("sums"), batch.column("counts")):
                sums, counts = np.frombuffer(s.as_buffer()), np.frombuffer(n.as_buffer())
                rows.append(int(counts[0]))
                mean_delay.append(float(sums[0] / counts[0]))
                means.append(np.where(counts > 0, sums / np.maximum(counts, 1), mean_delay[-1])[1:].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("trips"), pa.array(rows, pa.int64()), pa.array(mean_delay, pa.float64()),
                                              pa.array(means, pa.binary())], names=["group", "trips", "rows", "mean_delay", "means"])

    found = drawn.groupBy("group").applyInArrow(add, schema).mapInArrow(divide, "group string, trips long, rows long, mean_delay double, means binary")
    return found.withColumnRenamed("group", by)


def rank_confidence(df: DataFrame, top: int = 20, by: str = "route", level: float = 0.95, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """How sure each group's mean delay and rank are.

    Returns the group, ``trips``, ``rows``, ``mean_delay``, ``ci_low`` and
    ``ci_high`` (the bootstrap interval) and ``top<N>_share``, the share of
    replicates with its mean among the ``top`` highest; of equal means the
    group that comes first counts as higher. Each task sends on its highest
    means of a replicate only.
    """
    means = bootstrap_means(df, by, replicates=replicates, seed=seed).checkpoint()

    def interval(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(m.as_buffer()) for m in batch.column("means")]
            ends = np.quantile(np.array(values).reshape(-1, replicates), [(1 - level) / 2, (1 + level) / 2], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ends[0]), pa.array(ends[1])], names=[*batch.schema.names[:4], "ci_low", "ci_high"])

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                names = np.array(part.column(0).to_pylist(), object)
                values = np.array([np.frombuffer(m.as_buffer()) for m in part.column("means")])
                order = np.argsort([n.encode() for n in names])
                best = order[np.argsort(-values[order], axis=0, kind="stable")[:top]]
                replicate = np.broadcast_to(np.arange(replicates), best.shape)
                yield pa.RecordBatch.from_arrays([pa.array(replicate.ravel()), pa.array(names[best].ravel(), pa.string()), pa.array(values[best, replicate].ravel())],
                                                 names=["replicate", by, "mean"])

    rank = F.row_number().over(Window.partitionBy("replicate").orderBy(F.desc("mean"), by))
    ranked = means.select(by, "means").mapInArrow(highest, f"replicate long, `{by}` string, mean double").withColumn("rank", rank)
    shares = ranked.where(F.col("rank") <= top).groupBy(by).agg((F.count("*") / replicates).alias(f"top{top}_share"))
    found = means.mapInArrow(interval, f"`{by}` string, trips long, rows long, mean_delay double, ci_low double, ci_high double")
    return found.join(shares, by, "left").fillna(0.0, [f"top{top}_share"])
