"""Segments, forecasts, corrections and places: what they promise, and reference SQL."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlake.plans import addresses, customer_groups, vin_corrections, workshop
from tests.compare import assert_same_rows, duck
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (addresses.clean_addresses, addresses.ADDRESSES_CLEAN_SQL),
    (customer_groups.anonymous_customer_statistics, customer_groups.ANONYMOUS_CUSTOMER_STATISTICS_SQL)])
def test_jobs_match_reference_sql(spark, job, sql, scale, tmp_path):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder, lake_dir=str(tmp_path)), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vin_corrections_match_all_pairs(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(vin_corrections.vin_corrections(spark, folder), duck(folder), vin_corrections.VIN_CORRECTIONS_SQL)


def test_typing_errors(spark):
    """Made-up codes: equal, replaced, missing, added, swapped, and two errors apart."""
    left = spark.createDataFrame([("ABCD",), ("A",)], "a string")
    right = spark.createDataFrame([(s,) for s in ("ABCD", "ABXD", "ABD", "ABCDE", "BACD", "ABDC", "BADC", "AXXD", "B")],
                                  "b string")
    found = {(r.left, r.right): r.errors for r in vin_corrections.one_error_apart(left, right).collect()}
    assert found == {("ABCD", "ABCD"): 0, ("ABCD", "ABXD"): 1, ("ABCD", "ABD"): 1, ("ABCD", "ABCDE"): 1,
                     ("ABCD", "BACD"): 1, ("ABCD", "ABDC"): 1, ("A", "B"): 1}


def test_forms_of_a_text_are_not_broadcast(spark):
    codes = spark.range(10).select(F.col("id").cast("string").alias("code"))
    plan = vin_corrections.one_error_apart(codes, codes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_segments_are_compact(spark):
    rows = customer_groups.customer_segments(spark, tables_dir("sf0.01")).toPandas()
    assert rows["customer_id"].is_unique and set(rows["segment"]) == {1, 2, 3, 4, 5}
    assert rows.groupby("segment")["spend"].mean().is_monotonic_decreasing
    x = np.log1p(rows[["days", "spend", "visits"]].clip(lower=0).to_numpy(float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    own = rows["segment"].to_numpy() - 1
    centres = np.array([x[own == i].mean(axis=0) for i in range(5)])
    far = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (far.argmin(axis=1) == own).mean() >= 0.99
    assert far[np.arange(len(x)), own].sum() <= 0.3 * (x ** 2).sum()


def test_forecast_beats_last_years_mean(spark):
    folder, cutoff = tables_dir("sf0.01"), _dt.date(2026, 7, 1)
    found = workshop.workshop_forecast(spark, folder, cutoff).toPandas()
    visits = duck(folder).sql("""
        SELECT upper(trim(service_type)) AS service_type, date_diff('day', DATE '2026-07-01', service_date) AS day
        FROM after_sales_raw WHERE trim(service_type) <> '' AND service_date IS NOT NULL""").df()
    ours = plain = 0
    for r in found.itertuples():
        days = visits.loc[visits["service_type"] == r.service_type, "day"]
        came = days.between(7 * r.week - 7, 7 * r.week - 1).sum()
        ours += abs(came - r.visits)
        plain += abs(came - days.between(-364, -1).sum() / 52)
    assert len(found) == 13 * visits.loc[visits["day"] < 0, "service_type"].nunique()
    assert ours <= 0.8 * plain
