"""What each level of several categories adds to a number, all else equal.

The model is an overall value plus one effect per level, for example per stop,
route variant and hour. A row only counts how often pairs of levels meet, so
one aggregation holds all that least squares needs.

Levels of one category never meet, so the largest category, such as the stops,
can be eliminated from the equations in one pass, however many levels it has.
What is left is solved at once if it is narrow enough. Where several categories
are large, preconditioned conjugate gradients on tables find the same effects,
with one join and one aggregation over the pairs for each step.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERALL = "overall"
DIRECT_LEVELS = 2048  # levels beside the largest category that are solved at once: 32 MB a task


def level_pairs(rows: DataFrame, factors: Mapping[str, str], value: str) -> DataFrame:
    """How often two levels ``a`` and ``b`` meet in a row (``n``), and their rows' ``total`` value.

    A level is the number of its factor, then '=' and its text; NULL, a level
    of its own, has the number only. Level 0, the overall value, is in every row.
    """
    names = [F.lit("0"), *[F.concat_ws("=", F.lit(str(i)), F.expr(c).cast("string")) for i, c in enumerate(factors.values(), 1)]]
    narrow = rows.select(F.array(*names).alias("at"), F.expr(value).cast("double").alias("value")).where("value IS NOT NULL")
    pairs = F.array(*[F.struct(F.col("at")[i].alias("a"), F.col("at")[j].alias("b")) for i in range(len(names)) for j in range(i, len(names))])
    return narrow.select(F.explode(pairs).alias("pair"), "value").groupBy("pair.a", "pair.b").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))


def additive_effects(rows: DataFrame, factors: Mapping[str, str], value: str, shrinkage: float = 10.0,
                     tolerance: float = 1e-9, max_steps: int = 500, max_direct: int = DIRECT_LEVELS) -> DataFrame:
    """The effect of every level of every factor on ``value``, next to the plain mean of the level's rows.

    Factors (by name) and value are SQL expressions over the rows' columns.
    Effects minimise the squared errors plus ``shrinkage`` times the squared
    effects: a level is drawn towards zero as if it had that many further rows
    without an effect. Returns ``factor``, ``level`` (text), ``n``, ``mean``
    and ``effect``, and a row for the factor 'overall' with the value that
    effects are added to. Rows without a value are left out; NULL is a level of
    its own. ``shrinkage`` must be positive. With over ``max_direct`` levels
    beside the largest factor the solution is found step by step; RuntimeError
    is raised if ``max_steps`` do not bring the error down to ``tolerance`` of
    the first one.
    """
    if shrinkage <= 0:
        raise ValueError("shrinkage must be positive")
    pairs = level_pairs(rows, factors, value).checkpoint()
    factor = F.split("a", "=", 2)
    levels = pairs.where("a = b").select(
        F.monotonically_increasing_id().alias("id"), F.col("a").alias("name"), factor[0].cast("int").alias("factor"),
        F.get(factor, F.lit(1)).alias("level"), "n", "total").checkpoint()  # stored, so that ids stay as they are
    ids = levels.select("id", "name")
    met = pairs.where("a <> b").select("a", "b", "n")
    met = met.join(ids.toDF("i", "a"), "a").join(ids.toDF("j", "b"), "b")
    both = F.explode(F.array(F.struct(F.col("i").alias("to"), F.col("j").alias("of")), F.struct(F.col("j").alias("to"), F.col("i").alias("of"))))
    met = met.select(both.alias("way"), "n").select("way.to", "way.of", "n").repartition("of").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = dict(levels.groupBy("factor").count().collect())
    largest = max(sizes, key=sizes.get, default=0)
    if sum(sizes.values()) - sizes.get(largest, 0) <= max_direct:
        effects = _solve_at_once(levels, met, largest, shrinkage)
    else:
        effects = _solve_in_steps(levels, met, len(factors) + 1, shrinkage, tolerance, max_steps)
    met.unpersist()
    label = F.array(*[F.lit(name) for name in [OVERALL, *factors]])[F.col("factor")]
    return levels.join(effects, "id").select(label.alias("factor"), "level", "n", (F.col("total") / F.col("n")).alias("mean"), "effect")


def _diagonal(shrinkage: float) -> Column:
    return F.col("n") + F.when(F.col("factor") == 0, 0.0).otherwise(shrinkage)


def _solve_at_once(levels: DataFrame, met: DataFrame, largest: int, shrinkage: float) -> DataFrame:
    """Eliminates the levels of the factor ``largest``, solves for the others, and puts their effects back in."""
    sided = levels.select("id", "factor", _diagonal(shrinkage).alias("d"), "total")
    others = sided.where(F.col("factor") != largest).orderBy("id").toArrow()
    ids = others["id"].to_numpy()
    size = len(ids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What eliminated levels take from the equations of the others; the last column is the right-hand side."""
        sums = np.zeros((size, size + 1))
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                lists, d = part.column("others"), part.column("d").to_numpy()
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                id_, n = lists.flatten().flatten()
                counts = np.zeros((len(part), size))
                counts[row, np.searchsorted(ids, id_.to_numpy())] = n.to_numpy()
                sums += (counts / d[:, None]).T @ np.column_stack([counts, part.column("total").to_numpy()])
        i, j = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums[i, j])], names=["i", "j", "value"])

    gone = sided.where(F.col("factor") == largest).withColumnRenamed("id", "of")
    gathered = met.join(gone, "of").groupBy("of", "d", "total").agg(F.collect_list(F.struct("to", "n")).alias("others"))
    taken = gathered.select("d", "total", "others").mapInArrow(add_up, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    small = F.broadcast(sided.where(F.col("factor") != largest).select("id"))
    kept = met.join(small.toDF("of"), "of", "left_semi").join(small.toDF("to"), "to", "left_semi").toArrow()
    equations = np.column_stack([np.diag(others["d"].to_numpy()), others["total"].to_numpy()])
    equations[np.searchsorted(ids, kept["to"].to_numpy()), np.searchsorted(ids, kept["of"].to_numpy())] = kept["n"].to_numpy()
    equations[taken["i"].to_numpy(), taken["j"].to_numpy()] -= taken["value"].to_numpy()
    solved = np.linalg.solve(equations[:, :-1], equations[:, -1])
    solved = F.broadcast(levels.sparkSession.createDataFrame(list(zip(ids.tolist(), solved.tolist())), "id long, solved double"))
    explained = met.join(solved.withColumnRenamed("id", "of"), "of").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("n") * F.col("solved")).alias("explained"))
    rest = (F.col("total") - F.coalesce("explained", F.lit(0.0))) / F.col("d")
    return sided.join(solved, "id", "left").join(explained, "id", "left").select("id", F.coalesce("solved", rest).alias("effect")).checkpoint()


def _solve_in_steps(levels: DataFrame, met: DataFrame, n_factors: int, shrinkage: float, tolerance: float, max_steps: int) -> DataFrame:
    """Conjugate gradients over one row per level: effect ``x``, error ``r``, direction ``p`` and its image ``q``.

    The preconditioner divides by the diagonal and also solves for one common
    shift per factor, as shifts between factors are what converges slowest.
    Only a few sums per factor reach the driver.
    """
    state = levels.select("id", "factor", _diagonal(shrinkage).alias("d"), F.lit(0.0).alias("x"), F.col("total").alias("r"))
    sums = _by_factor(state, n_factors, r=F.col("r"), rr=F.col("r") * F.col("r") / F.col("d"), levels=F.lit(1.0), n=F.col("d"))
    n_rows = sums["n"][0]
    shifts = np.full((n_factors, n_factors), n_rows) + np.diag(shrinkage * sums["levels"] * (np.arange(n_factors) > 0))
    if not n_rows:
        return state.select("id", F.col("x").alias("effect"))

    def preconditioned(r: np.ndarray, rr: float) -> tuple[Column, float]:
        shift = np.linalg.solve(shifts, r)
        return F.col("r") / F.col("d") + F.array(*[F.lit(float(s)) for s in shift])[F.col("factor")], rr + float(r @ shift)

    direction, error = preconditioned(sums["r"], sums["rr"].sum())
    first, state = error, state.withColumn("p", direction)
    for _ in range(max_steps):
        if error <= tolerance**2 * first:
            return state.select("id", F.col("x").alias("effect"))
        image = met.join(state.select(F.col("id").alias("of"), "p"), "of").groupBy("to").agg(F.sum(F.col("n") * F.col("p")).alias("q"))
        state = state.join(image.withColumnRenamed("to", "id"), "id", "left").withColumn(
            "q", F.col("d") * F.col("p") + F.coalesce("q", F.lit(0.0))).checkpoint()
        r, q, d = F.col("r"), F.col("q"), F.col("d")
        sums = _by_factor(state, n_factors, r=r, q=q, pq=F.col("p") * q, rr=r * r / d, rq=r * q / d, qq=q * q / d)
        step = error / sums["pq"].sum()
        left = sums["rr"].sum() - 2 * step * sums["rq"].sum() + step**2 * sums["qq"].sum()
        state = state.select("id", "factor", "d", (F.col("x") + step * F.col("p")).alias("x"), (r - step * q).alias("r"), "p")
        direction, now = preconditioned(sums["r"] - step * sums["q"], left)
        state = state.withColumn("p", direction + now / error * F.col("p"))
        error = now
    raise RuntimeError(f"the effects have not converged within {max_steps} steps")


def _by_factor(state: DataFrame, n_factors: int, **terms: Column) -> dict[str, np.ndarray]:
    """Each term's sum over the levels of every factor."""
    found = {name: np.zeros(n_factors) for name in terms}
    for row in state.groupBy("factor").agg(*[F.sum(term).alias(name) for name, term in terms.items()]).collect():
        for name in terms:
            found[name][row["factor"]] = row[name]
    return found
