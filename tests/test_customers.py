"""Merged customer records against union-find, and visit scores against later visits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import cleaning, customers, propensity
from tests.conftest import tables_dir
from tests.test_components import union_find


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_master_matches_union_find(spark, scale):
    folder = tables_dir(scale)
    records = {r.id: r for r in cleaning.clean_customers(spark, folder).collect() if r.id is not None}
    held = {}
    for table in ("sales_raw", "after_sales_raw"):
        for r in spark.read.parquet(f"{folder}/{table}.parquet").select("customer_id", "vin").distinct().collect():
            if r.vin and r.vin.strip():
                held.setdefault(r.customer_id, set()).add(r.vin.strip().upper())
    links = [(i, i) for i in records]
    for i, r in records.items():
        name = " ".join((r.name or "").upper().split())
        if name:
            links += [(i, (name, "vin", v)) for v in held.get(i, ())]
            links += [(i, (name, "dob", r.dob_clean))] if r.dob_clean else []
            links += [(i, (name, "company"))] if r.customer_type == "CORPORATE" else []
    groups = {}
    for i, (first, _) in union_find(links).items():
        groups.setdefault(first, []).append(i)
    homes = {r.customer_id: (r.address, r.city, r.province)
             for r in spark.read.parquet(f"{folder}/customer_addresses.parquet").collect()}
    found = customers.customer_master(spark, folder).collect()
    assert {r.customer_id: r.merged_ids for r in found} == {k: sorted(v) for k, v in groups.items()}
    assert len(found) == len(groups) and any(len(g) > 1 for g in groups.values())
    if scale != "odd":  # there, ids repeat with other values
        for r in found:
            assert r.name == records[r.customer_id].name
            assert r.dob == next((records[i].dob_clean for i in r.merged_ids if records[i].dob_clean), None)
            assert (r.address, r.city, r.province) == next((homes[i] for i in r.merged_ids if i in homes), (None,) * 3)


def test_visit_scores_rank_later_visitors_higher(spark, sf001):
    day = dt.date(2026, 7, 1)
    visits = spark.read.parquet(f"{sf001}/after_sales_raw.parquet").where(
        F.col("service_date").between(day, day + dt.timedelta(days=179)))
    came = {r[0].strip().upper() for r in visits.select("vin").distinct().collect() if r[0]}
    scored = propensity.visit_propensity(spark, sf001, day).toPandas()
    assert scored["vin"].is_unique and scored["score"].between(0, 1).all()
    label = scored["vin"].isin(came)
    ranks, hits = scored["score"].rank(), label.sum()
    area = (ranks[label].sum() - hits * (hits + 1) / 2) / (hits * (len(label) - hits))
    assert area >= 0.6, area
