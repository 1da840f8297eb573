"""Least-squares line of magnitude on depth.

One pass of centred second moments (``regr_sxx``, ``regr_syy``, ``regr_sxy``)
over the complete pairs; everything else is arithmetic on that single row.
The p-value of the slope's t test with ``n - 2`` degrees of freedom equals the
regularised incomplete beta ``I(1 - r^2; (n - 2) / 2, 1 / 2)``, evaluated on
the aggregated row with the bundled commons-math3 through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.values import usable


def complete_pairs(stage: DataFrame) -> DataFrame:
    return (stage.select(F.col("depth").alias("x"), F.col("magnitude").alias("y"))
            .where(usable(F.col("x")) & usable(F.col("y"))))


def _moments(pairs: DataFrame) -> DataFrame:
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"))


def _fit(moments: DataFrame) -> DataFrame:
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    ok = (n >= 2) & (sxx > 0)
    raw_r = F.when(syy == 0, F.lit(0.0)).otherwise(F.try_divide(sxy, F.sqrt(sxx * syy)))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_r))
    dof = (n - 2).cast("double")
    beta = F.expr("reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
                  "_one_minus_r2, _half_dof, 0.5D)").cast("double")
    p = (F.when(n == 2, F.when(syy == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .when(F.col("_one_minus_r2") <= 0, F.lit(0.0))
          .otherwise(beta))
    std_err = F.when(n == 2, F.lit(0.0)).otherwise(
        F.sqrt(F.try_divide(F.try_divide(F.greatest(F.lit(0.0), 1 - F.col("_r") * F.col("_r")) * syy, sxx), dof)))
    return (moments
            .withColumn("_r", r)
            .withColumn("_one_minus_r2", F.greatest(F.lit(0.0), 1 - F.col("_r") * F.col("_r")))
            .withColumn("_half_dof", dof / 2)
            .select(
                "n", "x_min", "x_max",
                F.when(ok, F.try_divide(sxy, sxx)).alias("slope"),
                F.when(ok, F.col("my") - F.try_divide(sxy, sxx) * F.col("mx")).alias("intercept"),
                F.when(ok, F.col("_r")).alias("r_value"),
                F.when(ok, p).alias("p_value"),
                F.when(ok, std_err).alias("std_err")))


def depth_magnitude_regression(stage: DataFrame) -> DataFrame:
    """One row: n, slope, intercept, r_value, p_value, std_err.

    All five statistics are NULL with fewer than two pairs or constant depth;
    a constant magnitude gives r = 0.
    """
    return _fit(_moments(complete_pairs(stage))).select(
        "n", "slope", "intercept", "r_value", "p_value", "std_err")


DEPTH_MAGNITUDE_REGRESSION_SQL = """
WITH p AS (SELECT depth AS x, magnitude AS y FROM quake_stage
           WHERE depth IS NOT NULL AND NOT CAST(depth AS VARCHAR) IN ('nan', '-nan') AND magnitude IS NOT NULL AND NOT CAST(magnitude AS VARCHAR) IN ('nan', '-nan')),
m AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my FROM p),
f AS (SELECT n, sxx, syy, sxy, mx, my,
             greatest(-1.0, least(1.0, CASE WHEN syy = 0 THEN 0.0 ELSE sxy / sqrt(sxx * syy) END)) AS r
      FROM m)
SELECT n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN r END AS r_value,
       CASE WHEN n >= 2 AND sxx > 0 AND n = 2 THEN 0.0
            WHEN n >= 2 AND sxx > 0 THEN sqrt(greatest(0.0, 1 - r * r) * syy / sxx / (n - 2)) END AS std_err
FROM f
"""


def regression_line(stage: DataFrame) -> DataFrame:
    """The fitted line at the minimum and maximum depth, with r squared."""
    fit = _fit(_moments(complete_pairs(stage))).where(F.col("slope").isNotNull())
    ends = F.array(F.struct(F.lit(0).alias("point"), F.col("x_min").alias("depth")),
                   F.struct(F.lit(1).alias("point"), F.col("x_max").alias("depth")))
    return (fit.select(F.inline(ends), "slope", "intercept", "r_value")
            .select("point", "depth",
                    (F.col("intercept") + F.col("slope") * F.col("depth")).alias("fitted"),
                    (F.col("r_value") * F.col("r_value")).alias("r_squared")))


REGRESSION_LINE_SQL = """
WITH p AS (SELECT depth AS x, magnitude AS y FROM quake_stage
           WHERE depth IS NOT NULL AND NOT CAST(depth AS VARCHAR) IN ('nan', '-nan') AND magnitude IS NOT NULL AND NOT CAST(magnitude AS VARCHAR) IN ('nan', '-nan')),
m AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my, min(x) AS x_min, max(x) AS x_max FROM p),
f AS (SELECT *, sxy / sxx AS slope, my - (sxy / sxx) * mx AS intercept,
             greatest(-1.0, least(1.0, CASE WHEN syy = 0 THEN 0.0 ELSE sxy / sqrt(sxx * syy) END)) AS r
      FROM m WHERE n >= 2 AND sxx > 0),
e AS (SELECT 0 AS point, x_min AS depth, * EXCLUDE (x_min, x_max) FROM f
      UNION ALL SELECT 1, x_max, * EXCLUDE (x_min, x_max) FROM f)
SELECT point, depth, intercept + slope * depth AS fitted, r * r AS r_squared FROM e
"""
