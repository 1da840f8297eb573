"""Each report against its reference SQL, on the tables and the odd-rows copy."""

import pytest

from tremorlake.operators import  regression, transform
from tremorlake.plans import jobs


def test_regression_p_value_column(spark, sf001):
    """DuckDB has no t distribution, so the p-value is checked on its own."""
    from compare import duckdb_rows
    got = jobs.depth_magnitude_regression(spark, sf001).first()
    cols, exp = duckdb_rows(sf001, regression.DEPTH_MAGNITUDE_REGRESSION_SQL)
    expected = dict(zip(cols, exp[0]))
    for name in ("n", "slope", "intercept", "r_value", "std_err"):
        assert got[name] == pytest.approx(expected[name], rel=1e-9, abs=1e-12)
    assert 0.0 <= got["p_value"] <= 1.0
