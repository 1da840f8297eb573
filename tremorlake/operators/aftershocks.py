"""Aftershocks: the strongest earlier event whose zone and period an event falls into.

Zones and periods grow with magnitude, so a plain join on a grid would compare all
events of a swarm with each other, or send every event to many cells. Here space and
time are cut into blocks: cubes of 144 km, which know no date line and no pole, for
8 days. Each row is shuffled once to its own block and to the few others that its zone
and period touch. All further steps stay within a block, so they shuffle nothing:

1. An event is listed in every ward, a cube of 14.4 km, that has events and that its
   zone touches.
2. In each ward, a running maximum over time knows the strongest event so far that
   covers the whole ward to the end of the block. Weaker events are dropped.
3. The others are compared one by one with the later events of the ward, in slots of
   six hours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
WARD_KM = 14.4
BLOCK_WARDS = 10
#: No point of a ward is farther from its centre. The margin is for rounding.
HALF_KM = WARD_KM * math.sqrt(3) / 2 * 1.000001
HOUR = 3_600_000_000
DAY = 24 * HOUR
SLOT = 6 * HOUR
SPAN_SLOTS = 32
SPAN = SPAN_SLOTS * SLOT
_EVENT = ["dt", "latitude", "longitude", "magnitude"]
_PLACED = [*_EVENT, "t", "x", "y", "z", "reach", "until"]


def zone_km(magnitude: Column) -> Column:
    """Radius of the aftershock zone along the surface."""
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def period_days(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), F.when(magnitude >= 6.5, 0.032 * magnitude + 2.7389).otherwise(0.5409 * magnitude - 0.547))


def _chord(km: Column) -> Column:
    """Straight distance between points that lie km apart along the surface."""
    return F.when(km < math.pi * EARTH_KM, 2 * EARTH_KM * F.sin(km / (2 * EARTH_KM))).otherwise(2 * EARTH_KM + 1)


def located(stage: DataFrame) -> DataFrame:
    """Stage rows with a time, a finite magnitude and a finite position other than latitude 0, longitude 0."""
    finite = [F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False)) for c in ("magnitude", "latitude", "longitude")]
    return stage.where(F.col("dt").isNotNull() & finite[0] & finite[1] & finite[2] & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def _placed(rows: DataFrame) -> DataFrame:
    """Rows with their time, their point in space, the reach of their zone and the end of their period."""
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', dt)")
    lat, lon, m = F.radians("latitude"), F.radians("longitude"), F.col("magnitude")
    return rows.select("*", at.alias("t"), (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                       (EARTH_KM * F.sin(lat)).alias("z"), _chord(zone_km(m)).alias("reach"), (at + DAY * period_days(m)).alias("until"))


def _worldwide(placed: DataFrame) -> DataFrame:
    """One row with the periods of events whose zone is the whole Earth, which only mistaken magnitudes above 26 have.

    Equal magnitudes with periods that overlap are one entry.
    """
    lasting = F.floor(F.col("t") / (F.col("until") - F.col("t")))
    return (placed.where((F.col("magnitude") > 26) & (F.col("reach") > 2 * EARTH_KM))
            .groupBy("magnitude", lasting.alias("turn")).agg(F.min("t").alias("start"), F.max("until").alias("until"))
            .agg(F.collect_list(F.struct("magnitude", "start", "until")).alias("worldwide")))


def _off(cube: dict[str, Column], size: float) -> Column:
    """Square of the distance between x, y, z and a cube."""
    return sum((F.greatest(i * size - F.col(c), F.col(c) - (i + 1) * size, F.lit(0.0)) ** 2 for c, i in cube.items()), F.lit(0.0))


def _blocks(placed: DataFrame) -> DataFrame:
    """Each row in its own block, and in every other block that its zone and period touch, there without row.

    row has what grouping would lose: the id, and the sign of a magnitude of zero.
    """
    size = WARD_KM * BLOCK_WARDS
    local = F.col("reach") <= 2 * EARTH_KM
    reach = F.when(local, F.col("reach") + 0.01).otherwise(0.01)
    out = placed.crossJoin(F.broadcast(placed.agg(F.max("t").alias("last"))))
    cube = {c: F.col(f"b{c}") for c in "xyz"}
    home = F.col("span") == F.floor(F.col("t") / SPAN)
    block, near, far = F.col("span"), F.lit(0.0), F.lit(0.0)
    for c, i in cube.items():
        out = out.withColumn(f"b{c}", F.explode(F.sequence(F.floor((F.col(c) - reach) / size), F.floor((F.col(c) + reach) / size))))
        near += F.greatest(i * size, -(i + 1) * size, F.lit(0.0)) ** 2
        far += F.greatest(-i * size, (i + 1) * size) ** 2
        home &= i == F.floor(F.col(c) / size)
        block = block * 128 + i + 64
    on_surface = (near <= (EARTH_KM + 1) ** 2) & (far >= (EARTH_KM - 1) ** 2)
    until = F.when(local, F.least("until", F.col("last").cast("double"))).otherwise(F.col("t"))
    return (out.where(on_surface & (_off(cube, size) <= reach ** 2))
            .withColumn("span", F.explode(F.sequence(F.floor(F.col("t") / SPAN), F.floor(until / SPAN))))
            .select(block.alias("block"), F.when(home, F.struct("id", "magnitude")).alias("row"), *_EVENT))


def _in_wards(blocks: DataFrame) -> DataFrame:
    """Distinct events by block and ward, with the rows of those at home there.

    bound is the greatest magnitude of the earlier events that cover the ward to the
    end of the block. Events that can't be the strongest for any event are left out.
    """
    events = _placed(blocks.groupBy("block", *_EVENT).agg(F.collect_list("row").alias("rows")))
    own = F.lit(0)
    for c in "xyz":
        own = own * 1024 + F.floor(F.col(c) / WARD_KM) + 512
    lived_in = F.collect_set(F.when(F.size("rows") > 0, F.col("own"))).over(Window.partitionBy("block"))
    listed = events.withColumn("own", own).withColumn("wards", lived_in).withColumn("ward", F.explode("wards")).drop("wards")
    cube = {c: F.shiftright("ward", k).bitwiseAND(F.lit(1023)) - 512 for c, k in zip("xyz", (20, 10, 0))}
    away = sum((((i + 0.5) * WARD_KM - F.col(c)) ** 2 for c, i in cube.items()), F.lit(0.0))
    span_end = (F.shiftright("block", 21) + 1) * SPAN
    covers = (F.col("reach") >= HALF_KM) & (away <= (F.col("reach") - HALF_KM) ** 2) & (F.col("until") >= span_end)
    at_home = F.col("ward") == F.col("own")
    listed = (listed.where(at_home | (_off(cube, WARD_KM) <= (F.col("reach") + 0.01) ** 2))
              .select("block", "ward", *_PLACED, covers.alias("covers"), span_end.alias("span_end"),
                      F.when(at_home & (F.size("rows") > 0), F.col("rows")).alias("rows")))
    before = Window.partitionBy("block", "ward").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    return (listed.withColumns({"bound": F.max(F.when(F.col("covers"), F.col("magnitude"))).over(before),
                                "last": F.max(F.when(F.col("rows").isNotNull(), F.col("t"))).over(Window.partitionBy("block", "ward"))})
            .withColumn("leads", F.coalesce(F.col("last") > F.col("t"), F.lit(False)) & (F.col("bound").isNull() | (F.col("magnitude") > F.col("bound"))))
            .where(F.col("leads") | F.col("rows").isNotNull()))


def aftershock_catalog(stage: DataFrame) -> DataFrame:
    """Rows (id, dt, magnitude, main_magnitude) for all located stage rows.

    A row follows a stronger event if it comes later, within the event's period, and
    lies within its zone. main_magnitude is the greatest magnitude of the events that
    it follows; NULL marks an independent event. Copies of a row change nothing.
    """
    placed = _placed(located(stage).select("id", *_EVENT))
    partitions = int(stage.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = _in_wards(_blocks(placed).repartition(partitions, "block"))

    own = F.floor(F.col("t") / SLOT)
    begin = F.greatest(own, F.floor(F.col("span_end") / SLOT) - SPAN_SLOTS)
    end = F.when(F.col("leads"), F.floor(F.least(F.col("until"), F.col("last").cast("double")) / SLOT)).otherwise(own)
    main = F.struct(*[F.col(c) for c in ("magnitude", "t", "x", "y", "z", "reach", "until")])
    found = F.greatest("bound", "magnitude")
    event = F.struct("rows", "dt", "magnitude", "t", "x", "y", "z", found.alias("found"))
    here = F.col("rows").isNotNull() & (F.col("slot") == own)
    slots = (listed.withColumn("slot", F.explode(F.when(begin <= end, F.sequence(begin, end)).otherwise(F.array(own))))
             .groupBy("block", "ward", "slot")
             .agg(F.collect_list(F.when(F.col("leads"), main)).alias("mains"),
                  F.collect_list(F.when(here, event)).alias("events"), F.min(F.when(here, found)).alias("least"))
             .where(F.size("events") > 0))
    useful = slots.withColumn("mains", F.filter("mains", lambda m: m["magnitude"] > F.col("least")))

    e, m = F.col("event"), F.col("main")
    apart = sum(((e[c] - m[c]) ** 2 for c in "xyz"), F.lit(0.0))
    follows = (m["magnitude"] > e["found"]) & (e["t"] > m["t"]) & (e["t"] <= m["until"]) & (apart <= m["reach"] ** 2)
    # An empty main keeps the events that follow none of the others.
    pairs = (useful.select("block", "ward", "slot", F.concat(F.array(F.lit(None).cast(slots.schema["mains"].dataType.elementType)), "mains").alias("mains"),
                           F.posexplode("events").alias("pos", "event"))
             .select("block", "ward", "slot", "pos", "event", F.explode("mains").alias("main")).where(m.isNull() | follows))
    answers = (pairs.groupBy("block", "ward", "slot", "pos").agg(F.first("event").alias("event"), F.max(m["magnitude"]).alias("closer"))
               .crossJoin(F.broadcast(_worldwide(placed))))
    lasting = F.filter("worldwide", lambda w: (e["t"] > w["start"]) & (e["t"] <= w["until"]))
    best = F.greatest(e["found"], "closer", F.array_max(F.transform(lasting, lambda w: w["magnitude"])))
    return (answers.select(e["dt"].alias("dt"), F.when(best > e["magnitude"], best).alias("main_magnitude"),
                           F.explode(e["rows"]).alias("row"))
            .select("row.id", "dt", "row.magnitude", "main_magnitude"))


# Every pair compared: right for small tables.
AFTERSHOCK_CATALOG_SQL = """
WITH e AS (SELECT id, dt, magnitude, radians(latitude) AS lat, radians(longitude) AS lon, epoch_us(dt) AS t,
                  power(10, 0.1238 * magnitude + 0.983) AS km,
                  86400e6 * power(10, CASE WHEN magnitude >= 6.5 THEN 0.032 * magnitude + 2.7389 ELSE 0.5409 * magnitude - 0.547 END) AS lasts
           FROM quake_stage
           WHERE dt IS NOT NULL AND isfinite(magnitude) AND isfinite(latitude) AND isfinite(longitude) AND NOT (latitude = 0 AND longitude = 0)),
m AS (SELECT DISTINCT magnitude, lat, lon, t, km, lasts FROM e)
SELECT e.id, e.dt, e.magnitude, max(m.magnitude) AS main_magnitude
FROM e LEFT JOIN m ON m.magnitude > e.magnitude AND e.t > m.t AND e.t - m.t <= m.lasts
  AND 2 * 6371 * asin(least(1, sqrt(power(sin((e.lat - m.lat) / 2), 2) + cos(e.lat) * cos(m.lat) * power(sin((e.lon - m.lon) / 2), 2)))) <= m.km
GROUP BY e.id, e.dt, e.magnitude
"""
