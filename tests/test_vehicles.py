"""Addresses at the time of a visit, against a search through each customer's versions."""

from __future__ import annotations

from collections import Counter, defaultdict

from dealerlake.plans import feeds, vehicles


def test_visits_carry_the_address_of_their_day(spark, sf0001):
    versions = defaultdict(list)
    for v in feeds.address_history(spark, sf0001).collect():
        versions[v.customer_id].append(v)
    expected = Counter()
    for visit in spark.read.parquet(f"{sf0001}/after_sales_raw.parquet").collect():
        held = [v for v in versions[visit.customer_id] if visit.service_date
                and (v.valid_from is None or v.valid_from <= visit.service_date)]
        last = max(held, key=lambda v: v.version, default=None)
        expected[(*visit, *((last.address, last.city, last.province, last.version) if last else (None,) * 4))] += 1
    assert Counter(map(tuple, vehicles.visits_with_address_at_time(spark, sf0001).collect())) == expected
