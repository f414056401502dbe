"""The numbers behind distribution charts: kernel densities, box plots and
two-dimensional histograms.

Each summary first collapses the values to distinct (group, value, count)
rows, so even a group holding a third of all rows becomes a handful of rows
before any per-group work.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levelscope.operators.items import null_safe_join
from levelscope.session import checkpointed


def grid_points(start: float, stop: float, step: float) -> list[float]:
    """Evenly spaced grid from ``start`` to ``stop`` inclusive."""
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def kernel_density(df: DataFrame, groups: list[str], value: str, grid: list[float],
                   x: str = "x", out: str = "density") -> DataFrame:
    """Gaussian kernel density per group at fixed grid points.

    Bandwidth is Scott's rule on the sample deviation, ``h = s * n^(-1/5)``.
    Groups with fewer than two values or zero deviation are skipped.
    """
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull())
    stats = (vals.groupBy(*groups)
             .agg(F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"))
             .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)))
    distinct = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_w"))
    joined = null_safe_join(distinct, stats, groups)
    gridded = joined.withColumn(x, F.explode(F.array(*[F.lit(float(g)) for g in grid])))
    z = (F.col(x) - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-0.5 * z * z)
    return (gridded.groupBy(*groups, x)
            .agg(F.sum(kernel).alias("_k"), F.first("_n").alias("_n"),
                 F.first("_h").alias("_h"))
            .select(*groups, x,
                    (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)))
                    .alias(out)))


def exact_percentiles(counted: DataFrame, groups: list[str], probs: list[float],
                      bins: int = 1024) -> DataFrame:
    """(groups, n, _q): exact percentiles of ``counted`` (groups, _v, _c), where
    a row says that a group holds the value ``_v`` ``_c`` times.

    A percentile lies at position ``p * (n - 1)``, between two values if that is
    no whole number.  Each turn cuts the ranges of values that hold a wanted
    position into ``bins`` and keeps only the bins that hold one, until every
    range is a single value.  So a turn's aggregate has at most ``bins`` rows a
    range, however many distinct values a group has.
    """
    places = [(F.col("n") - 1) * F.lit(p) for p in probs]
    wanted = [side(place).cast("long") for place in places for side in (F.floor, F.ceil)]
    ranges = counted.groupBy(*groups).agg(
        F.sum("_c").alias("n"), F.min("_v").alias("_low"), F.max("_v").alias("_high")).withColumn(
        "_start", F.lit(0).cast("long"))
    ranges = checkpointed(ranges.withColumn("_end", F.col("n")))
    while not ranges.where("_low < _high").isEmpty():
        held = null_safe_join(counted, ranges, groups).where("_v between _low and _high")
        v, low, high = (F.col(c).cast("double") for c in ("_v", "_low", "_high"))
        # The highest value is never in the lowest one's bin, so every turn cuts.
        place = F.floor(F.try_divide(v - low, high - low) * (bins - 1))
        binned = held.withColumn("_bin", F.when(F.col("_v") == F.col("_high"), bins - 1).otherwise(
            F.least(F.coalesce(place, F.lit(0)), F.lit(bins - 2))))
        sizes = binned.groupBy(*groups, "n", "_start", "_bin").agg(
            F.sum("_c").alias("_size"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        up_to = F.sum("_size").over(Window.partitionBy(*groups, "_start").orderBy("_bin"))
        sizes = sizes.withColumn("_end", F.col("_start") + up_to)
        sizes = sizes.withColumn("_start", F.col("_end") - F.col("_size")).drop("_bin", "_size")
        ranges = checkpointed(sizes.where(reduce(
            or_, [(at >= F.col("_start")) & (at < F.col("_end")) for at in wanted])))

    def value_at(at: Column) -> Column:
        return F.max(F.when((at >= F.col("_start")) & (at < F.col("_end")), F.col("_low"))).cast("double")
    found = ranges.groupBy(*groups, "n").agg(
        *[value_at(at).alias(f"_at{i}") for i, at in enumerate(wanted)])
    return found.select(*groups, "n", F.array(*[
        F.col(f"_at{2 * i}") + (F.col(f"_at{2 * i + 1}") - F.col(f"_at{2 * i}")) * (place - F.floor(place))
        for i, place in enumerate(places)]).alias("_q"))


def box_stats(df: DataFrame, groups: list[str], value: str, exact: bool = True,
              accuracy: int = 10_000) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Exact quartiles come from ``exact_percentiles``.  Approximate quartiles use
    ``percentile_approx`` with rank error about ``n / accuracy``.  Whiskers are
    the furthest values within 1.5 IQR of the box.
    """
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    distinct = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    probs = [0.25, 0.5, 0.75]
    if exact:
        distinct = checkpointed(distinct)
        q = exact_percentiles(distinct, groups, probs)
    else:
        q = vals.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col("_v"), probs, accuracy).alias("_q"))
    q = q.select(*groups, "n",
                 F.col("_q")[0].cast("double").alias("q1"),
                 F.col("_q")[1].cast("double").alias("median"),
                 F.col("_q")[2].cast("double").alias("q3"))
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    joined = null_safe_join(distinct, q, groups)
    v = F.col("_v")
    return (joined.groupBy(*groups)
            .agg(F.first("n").alias("n"), F.first("q1").alias("q1"),
                 F.first("median").alias("median"), F.first("q3").alias("q3"),
                 F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                 F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_c"))
                       .otherwise(0)).cast("long").alias("outliers")))


def joint_histogram(df: DataFrame, groups: list[str],
                    pairs: list[tuple[str, str, float, str, float]]) -> DataFrame:
    """Two-dimensional histograms for several (name, x, x width, y, y width)
    pairs in one scan: a bin is ``floor(value / width)``; rows with a NULL
    coordinate are left out of that pair."""
    specs = F.array(*[
        F.struct(F.lit(name).alias("pair"),
                 F.floor(F.col(xc).cast("double") / F.lit(float(xw))).alias("x_bin"),
                 F.floor(F.col(yc).cast("double") / F.lit(float(yw))).alias("y_bin"))
        for name, xc, xw, yc, yw in pairs
    ])
    exploded = df.select(*groups, F.explode(specs).alias("_p")).select(
        "_p.pair", *groups, "_p.x_bin", "_p.y_bin")
    return (exploded.filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
            .groupBy("pair", *groups, "x_bin", "y_bin")
            .agg(F.count(F.lit(1)).alias("n")))


def long_means(df: DataFrame, ids: list[str], measures: dict[str, str], grp: str = "grp",
               measure: str = "measure", value: str = "value") -> DataFrame:
    """Reshape wide mean columns into (group, measure, value) rows.

    ``measures`` maps the output measure name to the wide column.
    """
    wide = df.select(*ids, *[F.col(c).cast("double").alias(m) for m, c in measures.items()])
    return wide.unpivot(ids, list(measures), measure, value)
