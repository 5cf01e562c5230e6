"""Benchmark overlap with common phrases and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import time

from dealerlake.llm import winnowing

PHRASE = "one of the most common"


def test_a_phrase_common_on_both_sides_costs_no_more_than_its_places(spark):
    """2,000 items and 2,000 places of a phrase would make four million pairs."""
    items = spark.createDataFrame([(i, f"i{i} a b c {PHRASE} d{i} e f g h{i}") for i in range(2000)], "item_id long, text string")
    text = " ".join(f"x{i} y z {PHRASE} u v w{i}" for i in range(2000))
    docs = spark.createDataFrame([(1, text), (2, f"i7 a b c {PHRASE} d7 e f g h7 end")], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: (r.n_hit, r["items"]) for r in winnowing.contamination(docs, items).collect()}
    assert found == {1: (0, []), 2: (14, ["7"])}
    assert time.monotonic() - start < 60


def test_rows_are_judged_by_their_own_text(spark):
    words = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([("b", words), ("b", words), ("a", words), (None, words), ("n", None)], "item_id string, text string")
    docs = spark.createDataFrame([(1, words), (1, words), (1, "clean"), (None, words), (2, None), (3, f"{words} " * 3000)],
                                 "doc_id long, text string").selectExpr("*", "1 as copy", "2 as window", "3 as start")
    found = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in winnowing.contamination(docs, items).collect())
    assert found == [("1", 1, 0, []), ("1", 20, 20, ["a", "b"]), ("1", 20, 20, ["a", "b"]), ("2", 0, 0, []),
                     ("3", 60_000, 60_000, ["a", "b"]), ("None", 20, 20, ["a", "b"])]
    assert winnowing.contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in winnowing.contamination(docs, items.limit(0)).collect()} == {0}
