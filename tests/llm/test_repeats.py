"""Repeat removal against a plain scan of all windows. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlake.llm import repeats


def expected(rows, min_words: int) -> list[tuple]:
    """Words left in each text, windows taken in order of doc_id and place."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - min_words + 1):
            window = tuple(words[at:at + min_words])
            gone.update(range(at, at + min_words) if window in seen else ())
            seen.add(window)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        found.append((doc_id, len(words), len(gone), None if text is None else left))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    """Passages copied between and within texts, near copies, loops of one word, and odd texts."""
    rng = np.random.default_rng(11)
    word = lambda: "aäbcdé"[rng.integers(6)] * int(rng.integers(1, 4))
    passage = [[word() for _ in range(int(n))] for n in rng.integers(5, 60, 12)]
    rows = []
    for i in range(300):
        parts = [passage[rng.integers(12)] if rng.random() < 0.6 else [word() for _ in range(int(rng.integers(30)))]
                 for _ in range(int(rng.integers(6)))]
        words = [w if rng.random() < 0.99 else word() for part in parts for w in part]
        rows.append((i * 3 - 90, "".join(w + " \n\t\x0b\x0c\r"[rng.integers(6)] for w in words)))
    return [*rows, (5000, None), (5001, ""), (5002, " \n "), (5003, "x " * 20_000), (5004, "x " * 50), (None, "x " * 25),
            (5005, "w" * 100_000), (5006, "nbsp stays whole")]


@pytest.mark.parametrize(("min_words", "prefix_words", "group_rows"), [(20, 5, 50_000), (20, 5, 20), (7, 3, 0), (6, 6, 9)])
def test_repeats_match_a_plain_scan(spark, texts, min_words, prefix_words, group_rows):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    found = repeats.drop_repeats(docs, min_words, prefix_words, group_rows)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=str) == expected(texts, min_words)


def test_repeated_rows_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " more"), (2, text)], "doc_id long, text string")
    clashing = docs.select("*", *[F.lit(str(i)).alias(c) for i, c in enumerate(("at", "prefix", "n", "n_words", "piece"))],
                           F.array(F.lit(1)).alias("tags"))
    found = repeats.drop_repeats(clashing).collect()
    assert [r.n_removed for r in found if r.doc_id == 2] == [30] and {tuple(r.tags) for r in found} == {(1,)}
    assert len({r.text for r in found if r.doc_id == 1 and r.n_words == 30}) == 1
    assert repeats.drop_repeats(clashing.limit(0)).count() == 0
