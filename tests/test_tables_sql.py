"""Table, snapshot and feed jobs against their reference SQL."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tremorlake.plans import jobs
from tremorlake.sources.tables import read_table

from compare import assert_same


def check_new_ids(spark, folder, job, sql, table):
    """Rows equal the SQL's but for ids; stored rows keep theirs, and new ones are distinct and larger."""
    got = job(spark, folder).cache()
    assert_same(got, folder, sql, drop=("id",))
    stored = [r.id for r in read_table(spark, folder, table or "quake_stage").select("id").collect()]
    new = [r.id for r in got.select("id").where(F.col("id").isNull() | (F.col("id") > max(stored))).collect()]
    assert None not in new or None in stored
    assert len(set(new)) == len(new)
    kept = Counter(r.id for r in got.select("id").collect()) - Counter(new)
    assert not kept - Counter(stored if table else [])
    got.unpersist()


def test_cluster_tree_matches_sql(spark, sf001):
    """Centroids are sums of per-cell sums, so they agree up to float summation order."""
    from compare import duckdb_rows
    from tremorlake.operators import maps
    cols, expected = duckdb_rows(sf001, maps.MARKER_CLUSTER_TREE_SQL)
    rows = [tuple(r) for r in jobs.marker_cluster_tree(spark, sf001).collect()]
    want = {(*r[:3], r[8]): r[3:8] for r in expected}
    got = {(*r[:3], r[8]): r[3:8] for r in rows}
    assert got.keys() == want.keys() and len(got) == len(rows) == len(expected)
    for key, (count, lat, lon, py, px) in got.items():
        w = want[key]
        assert (count, py, px) == (w[0], w[3], w[4]), key
        assert lat == pytest.approx(w[1], abs=1e-9) and lon == pytest.approx(w[2], abs=1e-9), key
