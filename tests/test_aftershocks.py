"""The aftershock catalogue against all pairs, on made-up events that grids get wrong easily."""

import datetime as dt
import random

from tremorlake.operators.aftershocks import AFTERSHOCK_CATALOG_SQL, aftershock_catalog
from tremorlake.plans import jobs
from tremorlake.schemas import STAGE

from compare import assert_same

START = dt.datetime(2024, 3, 1)


def stage_rows(spark, events):
    """Stage rows of (minutes after START, magnitude, latitude, longitude)."""
    return spark.createDataFrame([(i, None if minute is None else START + dt.timedelta(minutes=minute), "r", "p", m, lat, lon, 5.0, None, START)
                                  for i, (minute, m, lat, lon) in enumerate(events)],
                                 "id long, dt timestamp_ntz, region string, place string, magnitude double, latitude double, longitude double, depth double, "
                                 "raw_time long, created_at timestamp_ntz").select(*STAGE.fieldNames())


def test_catalogue_equals_all_pairs(spark, tmp_path):
    rng = random.Random(4)
    places = [(38.5, -117.9), (10.0, 179.97), (10.0, -179.98), (89.95, 10.0), (89.9, -170.0), (0.0, 0.1)]
    events = []
    for _ in range(1500):
        lat, lon = rng.choice(places)
        events.append((rng.choice([rng.uniform(0, 60), rng.uniform(0, 60_000)]), rng.choice([round(rng.expovariate(1.5) - 1, 1), -2.5, 6.49, 7.0]),
                       lat + rng.gauss(0, 0.05), lon + rng.gauss(0, 0.05)))
    nan = float("nan")
    events += rng.choices(events, k=500) + [(None, 1.0, 1.0, 1.0), (5, nan, 1.0, 1.0), (5, None, 1.0, 1.0), (5, 9.5, 0.0, 0.0), (5, 1.0, nan, 1.0), (1, 10.5, -80.0, 3.0)]
    rows = stage_rows(spark, events)
    rows.write.parquet(str(tmp_path / "quake_stage.parquet"))
    assert_same(aftershock_catalog(rows), str(tmp_path), AFTERSHOCK_CATALOG_SQL.replace("quake_stage", f"'{tmp_path}/quake_stage.parquet/*.parquet'"))
    assert aftershock_catalog(rows.limit(0)).count() == 0


def test_catalogue_of_exported_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.aftershock_catalog(spark, folder), folder, AFTERSHOCK_CATALOG_SQL)


def test_a_swarm_is_answered_by_its_strongest_event(spark):
    events = [(0, 4.0, 38.5, -118.0)] + [(1 + k / 10, 1.0 + k % 7 / 10, 38.5 + k % 11 / 1e4, -118.0) for k in range(40_000)]
    found = aftershock_catalog(stage_rows(spark, events)).groupBy("main_magnitude").count().collect()
    assert {r["main_magnitude"]: r["count"] for r in found} == {None: 1, 4.0: 40_000}


def test_zones_without_end(spark, tmp_path):
    # Made-up magnitudes: mistaken ones whose zones are the whole Earth or a large part of it.
    events = [(0, 1.0, 10.0, 10.0), (1, 99.9, 80.0, -170.0), (2, 99.9, -45.0, 20.0), (3, 15.0, 5.0, 179.9), (4, 400.0, 1.0, 1.0), (5, 1.0, 5.0, -179.0),
              (60_000, 2.0, -89.99, 0.0), (60_000, 99.9, 3.0, 3.0), (600_000, 27.0, 3.0, 3.0), (600_001, 14.0, 3.0, 4.0)]
    for name, some in {"all": events, "no_400": [e for e in events if e[1] != 400.0]}.items():
        rows = stage_rows(spark, some)
        rows.write.parquet(str(tmp_path / name))
        assert_same(aftershock_catalog(rows), str(tmp_path), AFTERSHOCK_CATALOG_SQL.replace("quake_stage", f"'{tmp_path}/{name}/*.parquet'"))


def test_rows_are_shuffled_once(spark, sf001):
    found = jobs.aftershock_catalog(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # The second one groups the few events whose zone is the whole Earth.
    assert len(shuffles) == 2 and sum("(block" in line for line in shuffles) == 1


def test_negative_zero_stays(spark):
    found = aftershock_catalog(stage_rows(spark, [(0, 0.0, 1.0, 1.0), (0, -0.0, 1.0, 1.0)])).orderBy("id").collect()
    assert [str(r["magnitude"]) for r in found] == ["0.0", "-0.0"]
