"""Connected components against a brute-force union-find."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealerlake.operators.components import connected_components
from dealerlake.plans import households
from tests.conftest import tables_dir


def union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for customer, vin in links:
        by_vin.setdefault(vin, []).append(customer)
    for members in by_vin.values():
        for c in members:
            a, b = find(members[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for customer, _ in links:
        groups.setdefault(find(customer), set()).add(customer)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    folder = tables_dir(scale)
    links = set()
    for name in ("sales_raw", "after_sales_raw"):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").select("customer_id", "vin").collect():
            if r[0] is not None and r[1] is not None:
                links.add((r[0], r[1]))
    got = {r.customer_id: (r.component, r.size)
           for r in households.vehicle_customer_components(spark, folder).collect()}
    assert got == union_find(links)


def test_long_chain_and_isolated_nodes(spark):
    # A path 1-2-...-60 needs many rounds of plain label propagation.
    n = 60
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(200, 100)], "src long, dst long")
    nodes = spark.range(1, n + 1).select(F.col("id").alias("node")).unionByName(
        spark.createDataFrame([(100,), (200,), (300,)], "node long"))
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 1 for i in range(1, n + 1)}, 100: 100, 200: 100, 300: 300}
