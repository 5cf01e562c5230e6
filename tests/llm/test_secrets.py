"""Ordinary strings that look unusual, against random keys. All are made up for the test."""

from __future__ import annotations

import numpy as np

from dealerlake.llm import secrets

ORDINARY = """\
550e8400-e29b-41d4-a716-446655440000
2024-01-15T10-30-00Z
/usr/lib/x86_64-linux-gnu/libstdc
iPhone15ProMaxSilicone
PlayStation5DualSenseController
getElementsByClassName2
node-v18-linux-x64/bin
application/x-www-form-urlencoded
IMG_20240115_103000_HDR
ThinkPadX1CarbonGen11
us-east-1b-prod-web-server-03
org_apache_commons_collections
WindowsServer2019Datacenter
/var/log/nginx/access_log-20240115
""".split()


def test_ordinary_strings_and_keys(spark):
    docs = spark.createDataFrame([("the quick brown fox jumps over the lazy dog",), (None,)], "text string")
    models = secrets.StringModels(secrets.labelled_samples(docs))
    alarms = [s for s in ORDINARY if secrets.find_secrets(f"see {s} now", models)[1]]
    assert len(alarms) <= 1, alarms
    rng = np.random.default_rng(12)
    keys = ["".join(rng.choice(list(secrets._ALPHABET[:62]), 24)) for _ in range(300)]
    assert sum(bool(secrets.find_secrets(f"see {k} now", models)[1]) for k in keys) >= 294


def test_empty_table_and_many_spans(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    models = secrets.StringModels(secrets.labelled_samples(docs))
    assert secrets.secret_spans(docs, models).count() == 0
    base, _ = secrets.find_secrets(("0a" * 16 + " ") * 50_000, models)
    assert len(base) == 50_000
