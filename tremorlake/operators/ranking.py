"""Order statistics and surrogate keys without a single-task step.

* :func:`new_ids` numbers rows above a start value where they stand, without a
  shuffle, a sort or a second pass.
* :func:`exact_medians` finds middle values by counting rows per value and then per
  range of values.  It is one lazy plan with a single scan, and no task ever orders more
  than one narrow range of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.values import usable

def new_ids(start: Column) -> Column:
    """Distinct ids above ``start`` for the rows of one DataFrame.

    Ids have gaps: each partition takes its own range of 2^33 values.  They may
    differ when the rows are computed again, so store them with the rows before
    using them.
    """
    return start + 1 + F.monotonically_increasing_id()


def max_id(table: DataFrame, id_col: str = "id") -> Column:
    """The largest stored id (0 for an empty table) as a scalar subquery."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows (name, v, n): how often each usable (non-NULL, non-NaN) value stands in each column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.inline(pairs)).where(usable(F.col("v"))).groupBy("name", "v").agg(F.count("*").alias("n"))


def exact_medians(counts: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the exact median of each column in ``counts`` (see :func:`value_counts`).

    The middle value, or the mean of the two middle values for an even count; NULL
    without values.  Infinite values count at either end.  Values are grouped into
    ranges of about 1.6 % first, then the ranges that hold a middle rank into 65,536
    equal steps; only values of one step are ordered one by one.
    """
    ranged = counts.withColumn("range", F.signum("v") * F.rint(64 * F.log1p(F.abs("v"))))
    ranges = ranged.groupBy("name", "range").agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    middle = ranges.groupBy("name").agg(F.sum("n").alias("all")).select(
        "name", F.posexplode(F.array(F.expr("(all - 1) div 2"), F.expr("all div 2"))).alias("side", "rank"))

    def holding_rank(groups: DataFrame, order: str) -> DataFrame:
        """The group of each column and side that holds the rank, with the rank counted from the group's start."""
        so_far = F.sum("n").over(Window.partitionBy("name", "side").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        return (groups.withColumn("upto", so_far).where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("n") <= F.col("rank")))
                .withColumn("rank", F.col("rank") - F.col("upto") + F.col("n")).drop("upto", "n"))

    # Two rows for each column, so broadcasting them is safe at any size.
    wide = F.broadcast(holding_rank(ranges.join(F.broadcast(middle), "name"), "range"))
    step = F.when(F.col("high") > F.col("low"), F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * 65_535)).otherwise(0)
    stepped = ranged.join(wide, ["name", "range"]).select("name", "side", "rank", step.alias("step"), "v", "n")
    narrow = F.broadcast(holding_rank(stepped.groupBy("name", "side", "rank", "step").agg(F.sum("n").alias("n")), "step"))
    found = holding_rank(stepped.drop("rank").join(narrow, ["name", "side", "step"]), "v")

    def median(col: str) -> Column:
        own = F.when(F.col("name") == col, F.col("v"))
        return F.when(F.min(own) == F.max(own), F.min(own)).otherwise((F.min(own) + F.max(own)) / 2).alias(col)

    return found.agg(*[median(c) for c in cols])
