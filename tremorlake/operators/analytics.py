"""Statistics over stage rows: summary, histogram, centre, daily trend, regions.

Every operator accepts any DataFrame with the stage columns, so the same code
serves the whole stage table and the newest-rows frame of the dashboard.
Overlapping daily snapshots repeat events (each run re-fetches 15 days), and
no operator here deduplicates: every count includes the copies.

Missing measurements may be NULL or NaN (older loads stored NaN); both are
skipped by every aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.time import event_date
from tremorlake.functions.values import clean, format_fixed2, usable
from tremorlake.operators.ranking import exact_medians, value_counts

HISTOGRAM_BINS = 19


def stage_stats(stage: DataFrame) -> DataFrame:
    """One row: total rows, mean and max magnitude, first/last time, regions."""
    m = clean(F.col("magnitude"))
    return stage.agg(
        F.count(F.lit(1)).alias("total_earthquakes"),
        F.avg(m).alias("avg_magnitude"),
        F.max(m).alias("max_magnitude"),
        F.min("dt").alias("earliest_date"),
        F.max("dt").alias("latest_date"),
        F.count_distinct("region").alias("region_count"),
    )


def region_partials(stage: DataFrame, *keys: str) -> DataFrame:
    """Partial statistics per region (NULL is one too) and further keys, which can be merged.

    A distinct count can't be merged, and streams can't keep one.  So there is one row
    per region, and regions are counted over those rows.
    """
    m = clean(F.col("magnitude"))
    return (stage.groupBy(*keys, "region")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(m).alias("mag_sum"), F.count(m).alias("mag_n"),
                 F.max(m).alias("mag_max"), F.min("dt").alias("dt_min"), F.max("dt").alias("dt_max")))


def stats_from_partials(partials: DataFrame) -> DataFrame:
    """The row of :func:`stage_stats` from :func:`region_partials`."""
    return partials.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_earthquakes"),
        (F.sum("mag_sum") / F.sum("mag_n")).alias("avg_magnitude"),
        F.max("mag_max").alias("max_magnitude"),
        F.min("dt_min").alias("earliest_date"),
        F.max("dt_max").alias("latest_date"),
        F.count_distinct("region").alias("region_count"))


STAGE_STATS_SQL = """
SELECT count(*) AS total_earthquakes,
       avg(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS avg_magnitude,
       max(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS max_magnitude,
       min(dt) AS earliest_date, max(dt) AS latest_date,
       count(DISTINCT region) AS region_count
FROM quake_stage
"""


def region_count(stage: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL regions, compared by code points."""
    return stage.agg(F.count_distinct("region").alias("region_count"))


REGION_COUNT_SQL = "SELECT count(DISTINCT region) AS region_count FROM quake_stage"


def region_count_approx(stage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the region count (relative error ``rsd``)."""
    return stage.agg(F.approx_count_distinct("region", rsd).cast("double").alias("approx_region_count"))


def usable_magnitudes(stage: DataFrame) -> DataFrame:
    return stage.select(F.col("magnitude").alias("m")).where(usable(F.col("m")))


def magnitude_histogram(stage: DataFrame) -> DataFrame:
    """19 bins between 20 evenly spaced edges from the minimum to the maximum.

    Edge ``i`` is ``lo + i * ((hi - lo) / 19)`` for ``i`` in 0..18 and edge 19
    is ``hi``.  A value lands in bin ``#{i : edge(i) <= x} - 1``; the last bin
    is closed.  Rows are first counted per distinct magnitude (a partial
    aggregate), so the edge comparisons run once per distinct value.
    """
    m = usable_magnitudes(stage)
    bounds = m.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    if bounds["lo"] is None:
        return stage.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = F.lit(bounds["lo"]).cast("double"), F.lit(bounds["hi"]).cast("double")
    step = (hi - lo) / F.lit(float(HISTOGRAM_BINS))
    edges = F.transform(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1)),
                        lambda i: lo + i.cast("double") * step)
    per_value = m.groupBy("m").agg(F.count(F.lit(1)).alias("c"))
    per_bin = (per_value
               .select((F.size(F.filter(edges, lambda e: e <= F.col("m"))) - 1).alias("bin"), "c")
               .groupBy("bin").agg(F.sum("c").alias("count")))
    bins = (stage.sparkSession.range(HISTOGRAM_BINS)
            .select(F.col("id").cast("int").alias("bin"))
            .select("bin",
                    (lo + F.col("bin").cast("double") * step).alias("lower"),
                    F.when(F.col("bin") == HISTOGRAM_BINS - 1, hi)
                     .otherwise(lo + (F.col("bin") + 1).cast("double") * step).alias("upper")))
    return (bins.join(per_bin, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


MAGNITUDE_HISTOGRAM_SQL = """
WITH m AS (SELECT magnitude AS x FROM quake_stage WHERE magnitude IS NOT NULL AND NOT CAST(magnitude AS VARCHAR) IN ('nan', '-nan')),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM m),
e AS (SELECT i, lo + CAST(i AS DOUBLE) * ((hi - lo) / 19.0) AS edge FROM b, range(19) t(i) WHERE n > 0),
v AS (SELECT x, (SELECT count(*) FROM e WHERE e.edge <= m.x) - 1 AS bin FROM m)
SELECT CAST(e.i AS INTEGER) AS bin, e.edge AS lower,
       CASE WHEN e.i = 18 THEN (SELECT hi FROM b) ELSE lead(e.edge) OVER (ORDER BY e.i) END AS upper,
       (SELECT count(*) FROM v WHERE v.bin = e.i) AS count
FROM e
"""


def magnitude_center(stage: DataFrame) -> DataFrame:
    """One row: exact mean and exact median of the usable magnitudes."""
    counts = value_counts(stage, ["magnitude"])
    mean = counts.agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"))
    return mean.select("mean", exact_medians(counts, ["magnitude"]).scalar().alias("median"))


MAGNITUDE_CENTER_SQL = """
SELECT avg(magnitude) AS mean, median(magnitude) AS median
FROM quake_stage WHERE magnitude IS NOT NULL AND NOT CAST(magnitude AS VARCHAR) IN ('nan', '-nan')
"""


def magnitude_center_approx(stage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact mean, approximate median (rank error at most ``1/accuracy``)."""
    m = usable_magnitudes(stage)
    return m.agg(F.avg("m").alias("mean"),
                 F.percentile_approx("m", 0.5, accuracy).alias("approx_median"))


def magnitude_distribution(stage: DataFrame) -> DataFrame:
    """The histogram rows, each carrying the mean and median the chart marks."""
    center = magnitude_center(stage).select(F.struct("mean", "median")).scalar()
    return magnitude_histogram(stage).withColumns({"mean": center["mean"], "median": center["median"]})


def daily_counts(stage: DataFrame) -> DataFrame:
    """Rows per calendar date of ``dt``; days without rows are absent."""
    return (stage.where(F.col("dt").isNotNull())
            .groupBy(event_date(F.col("dt")).alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


DAILY_COUNTS_SQL = """
SELECT CAST(dt AS DATE) AS date, count(*) AS count FROM quake_stage
WHERE dt IS NOT NULL GROUP BY 1
"""


def with_moving_avg(daily: DataFrame) -> DataFrame:
    """Trailing mean over the current and two preceding rows (not days).

    NULL until three rows are available.  The window runs over one row per
    day, so its single ordering partition stays small at any table size.
    """
    w = Window.orderBy("date").rowsBetween(-2, 0)
    return daily.withColumn(
        "moving_avg", F.when(F.count(F.lit(1)).over(w) == 3, F.avg("count").over(w)))


def daily_moving_avg(stage: DataFrame) -> DataFrame:
    return with_moving_avg(daily_counts(stage)).select("date", "count", "moving_avg")


DAILY_MOVING_AVG_SQL = """
WITH d AS (SELECT CAST(dt AS DATE) AS date, count(*) AS count FROM quake_stage WHERE dt IS NOT NULL GROUP BY 1)
SELECT date, count,
       CASE WHEN count(*) OVER w = 3 THEN avg(count) OVER w END AS moving_avg
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def peak_day(stage: DataFrame) -> DataFrame:
    """The busiest day; the earliest date wins a tie."""
    return daily_counts(stage).orderBy(F.desc("count"), F.asc("date")).limit(1)


PEAK_DAY_SQL = """
SELECT CAST(dt AS DATE) AS date, count(*) AS count FROM quake_stage
WHERE dt IS NOT NULL GROUP BY 1 ORDER BY count DESC, date ASC LIMIT 1
"""


def daily_trend(stage: DataFrame) -> DataFrame:
    """Daily counts, the moving average and a flag on the peak day."""
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("date")))
    return (with_moving_avg(daily_counts(stage))
            .withColumn("is_peak", rank == 1)
            .select("date", "count", "moving_avg", "is_peak"))


DAILY_TREND_SQL = """
WITH d AS (SELECT CAST(dt AS DATE) AS date, count(*) AS count FROM quake_stage WHERE dt IS NOT NULL GROUP BY 1)
SELECT date, count,
       CASE WHEN count(*) OVER w = 3 THEN avg(count) OVER w END AS moving_avg,
       row_number() OVER (ORDER BY count DESC, date ASC) = 1 AS is_peak
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def recent_events(stage: DataFrame, n: int = 500) -> DataFrame:
    """The newest ``n`` rows by ``dt`` (NULL first), ties by id descending."""
    return (stage.orderBy(F.desc_nulls_first("dt"), F.desc("id")).limit(n)
            .select("id", "dt", "region", "place", "magnitude", "latitude", "longitude", "depth"))


RECENT_EVENTS_SQL = """
SELECT id, dt, region, place, magnitude, latitude, longitude, depth FROM quake_stage
ORDER BY dt DESC NULLS FIRST, id DESC LIMIT 500
"""


def region_activity(stage: DataFrame) -> DataFrame:
    """Rows per non-NULL region."""
    return (stage.where(F.col("region").isNotNull())
            .groupBy("region").agg(F.count(F.lit(1)).alias("count")))


REGION_ACTIVITY_SQL = """
SELECT region, count(*) AS count FROM quake_stage WHERE region IS NOT NULL GROUP BY region
"""


def top_regions(stage: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent regions, ranked 1..k.

    Ties are broken by the region's latest event time (newest first, a region
    without times last) and then by the region text in code-point order.
    """
    ranked = (stage.where(F.col("region").isNotNull())
              .groupBy("region")
              .agg(F.count(F.lit(1)).alias("count"), F.max("dt").alias("latest")))
    order = [F.desc("count"), F.desc_nulls_last("latest"), F.asc("region")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "region", "count")


TOP_REGIONS_SQL = """
WITH r AS (SELECT region, count(*) AS count, max(dt) AS latest FROM quake_stage
           WHERE region IS NOT NULL GROUP BY region)
SELECT CAST(row_number() OVER (ORDER BY count DESC, latest DESC NULLS LAST, region ASC) AS INTEGER) AS rank,
       region, count
FROM r ORDER BY count DESC, latest DESC NULLS LAST, region ASC LIMIT 3
"""


def top_regions_text(stage: DataFrame, k: int = 3) -> DataFrame:
    """The top regions in rank order joined with ``", "`` ('' when none)."""
    top = top_regions(stage, k)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "region")))
    return top.agg(F.coalesce(F.array_join(F.transform(ordered, lambda s: s["region"]), ", "),
                              F.lit("")).alias("text"))


TOP_REGIONS_TEXT_SQL = """
WITH r AS (SELECT region, count(*) AS count, max(dt) AS latest FROM quake_stage
           WHERE region IS NOT NULL GROUP BY region),
t AS (SELECT region, row_number() OVER (ORDER BY count DESC, latest DESC NULLS LAST, region ASC) AS rank FROM r)
SELECT coalesce(string_agg(region, ', ' ORDER BY rank), '') AS text FROM t WHERE rank <= 3
"""


def dashboard_summary(stage: DataFrame, k: int = 3) -> DataFrame:
    """The dashboard's summary table as one row."""
    m = clean(F.col("magnitude"))
    text = top_regions_text(stage, k).select("text").scalar()
    return (stage.agg(F.count(F.lit(1)).alias("total"),
                      F.avg(m).alias("avg_magnitude"),
                      F.max(m).alias("max_magnitude"),
                      F.min(m).alias("min_magnitude"),
                      F.avg(clean(F.col("depth"))).alias("avg_depth"),
                      F.to_date(F.min("dt")).alias("first_day"),
                      F.to_date(F.max("dt")).alias("last_day"))
            .withColumn("top_regions", text)
            .withColumn("avg_magnitude_text", format_fixed2(F.col("avg_magnitude"))))


DASHBOARD_SUMMARY_SQL = """
WITH r AS (SELECT region, count(*) AS count, max(dt) AS latest FROM quake_stage
           WHERE region IS NOT NULL GROUP BY region),
t AS (SELECT region, row_number() OVER (ORDER BY count DESC, latest DESC NULLS LAST, region ASC) AS rank FROM r),
s AS (SELECT count(*) AS total,
       avg(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS avg_magnitude,
       max(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS max_magnitude,
       min(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS min_magnitude,
       avg(CASE WHEN CAST(depth AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE depth END) AS avg_depth,
       CAST(min(dt) AS DATE) AS first_day, CAST(max(dt) AS DATE) AS last_day
      FROM quake_stage)
SELECT s.*, (SELECT coalesce(string_agg(region, ', ' ORDER BY rank), '') FROM t WHERE rank <= 3) AS top_regions,
       printf('%.2f', avg_magnitude) AS avg_magnitude_text
FROM s
"""


def region_daily_activity(stage: DataFrame) -> DataFrame:
    """Rows per region and calendar date (NULL region or dt left out)."""
    return (stage.where(F.col("region").isNotNull() & F.col("dt").isNotNull())
            .groupBy("region", event_date(F.col("dt")).alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


REGION_DAILY_ACTIVITY_SQL = """
SELECT region, CAST(dt AS DATE) AS date, count(*) AS count FROM quake_stage
WHERE region IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2
"""


MAGNITUDE_DISTRIBUTION_SQL = f"""
WITH h AS ({MAGNITUDE_HISTOGRAM_SQL}), c AS ({MAGNITUDE_CENTER_SQL})
SELECT h.bin, h.lower, h.upper, h.count, c.mean, c.median FROM h, c
"""
