"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

import pytest

from dealerlake.plans import reports
from tests.compare import duck
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_vins_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = dict(duck(folder).sql(
        "SELECT strftime(service_date, '%Y-%m'), count(DISTINCT vin) FROM after_sales_raw "
        "WHERE service_date IS NOT NULL AND vin IS NOT NULL GROUP BY 1").fetchall())
    got = {r.periode: r.vins for r in reports.approx_distinct_vins_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_rank_within_one_percent(spark, scale):
    folder = tables_dir(scale)
    con = duck(folder)
    valid = con.sql("SELECT model, price_clean FROM (" + reports.SALES_CLEAN_SQL + ") "
                    "WHERE NOT is_duplicate AND price_clean IS NOT NULL").fetchall()
    prices: dict = {}
    for model, price in valid:
        prices.setdefault(model, []).append(price)
    got = {r.model: r for r in reports.approx_price_quantiles_by_model(spark, folder).collect()}
    assert set(got) == set(prices)
    for model, values in prices.items():
        values.sort()
        n = len(values)
        row = got[model]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            assert value in values
            lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (model, q)
