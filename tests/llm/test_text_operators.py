"""Text operators against brute force, exact round trips and held-out labels.

All texts, addresses, keys and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlake.llm import (licences, lines, secrets, segmentations, simhash, syncmers,
                            toxicity, urls, winnowing)
from dealerlake.llm.texts import read_source
from tests.conftest import tables_dir

ODD = [(1, "one two three four five six"), (2, None), (3, ""), (4, "one two three four five six"),
       (None, "one two"), (5, "x " * 30_000), (5, "Ünïcode ▁ 🎉\n\tb")]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty and a long text, repeated rows and ids, and clashing extra columns."""
    return spark.createDataFrame(ODD, "doc_id long, text string").select(
        "*", F.lit("s").alias("source"), F.lit(1).alias("key"), F.lit(2).alias("print"), F.lit(3).alias("doc"))


@pytest.fixture(scope="module")
def vocabulary():
    return segmentations.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentations.MODEL_FILE))


def test_simhash_components_match_all_pairs(spark, sf001):
    docs = read_source(spark, sf001, "documents")
    found = simhash.near_duplicates(docs).toPandas()
    prints = found["print"].to_numpy(np.int64).view(np.uint64)
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.MAX_BITS
    while True:
        lowest = np.array([group[row].min() for row in near])
        if (lowest == group).all():
            break
        group = lowest
    smallest = found.groupby(group)["doc_id"].transform("min")
    assert (smallest == found["component_id"]).all()


def test_simhash_odd_rows(odd):
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    by_id = {r.doc_id: r for r in found}
    assert by_id[2]["print"] == by_id[3]["print"] == 0 and by_id[3].component_id == 2
    assert by_id[4].component_id == 1
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    word = lambda: f"w{rng.integers(6)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 4, 13, 14, 30, 40])]
    items += [(9, None), (10, "...")]
    docs = [(i, " ".join(word() for _ in range(60))) for i in range(20)]
    docs += [(100 + i, f"Foo {t.upper()} bar" if t else None) for i, t in items]
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    found = winnowing.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string"))
    texts = dict(docs)
    for row in found.collect():
        words, hit, ids = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            theirs = split(text)
            n = min(13, len(theirs))
            for j in range(len(theirs) - n + 1 if n else 0):
                for i in range(len(words) - n + 1):
                    if words[i:i + n] == theirs[j:j + n]:
                        ids.add(str(item))
                        hit |= set(range(i, i + n))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))


def test_spread_lines_leave_one_copy(spark):
    shared = "this notice stands on every site"
    docs = spark.createDataFrame(
        [(1, "a", f"own text\n{shared}"), (2, "b", f"{shared}\nother text"), (3, "b", None),
         (4, "b", "only on one site here"), (5, "b", "only on one site here"), (6, "c", "short\nline"),
         (7, "d", "short\nline")], "doc_id long, source string, text string")
    found = {r.doc_id: (r.text, r.lines_dropped) for r in lines.drop_spread_lines(docs).collect()}
    assert found == {1: (f"own text\n{shared}", 0), 2: ("other text", 1), 3: (None, 0),
                     4: ("only on one site here", 0), 5: ("only on one site here", 0),
                     6: ("short\nline", 0), 7: ("short\nline", 0)}


def test_short_and_unspaced_lines_spread(spark):
    """A short line goes if it stands on many sites, and a long one without spaces counts as long."""
    unspaced = "本网站的所有内容均受版权保护"
    rows = [(i, f"s{i}", "Back to top\n \n" + ("Rare\n" if i < 19 else "") + (unspaced if i < 2 else f"n{i}"))
            for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in lines.drop_spread_lines(docs).collect()}
    assert found == {i: t if i == 0 else t.replace("Back to top\n", "").replace(f"\n{unspaced}", "")
                     for i, _, t in rows}


def test_passages_of_one_site_leave_one_copy(spark):
    passage, line = (" ".join(f"w{i}" for i in range(n)) for n in (51, 50))
    docs = spark.createDataFrame([(i, "s", f"own {i}\n{passage}\n{line}") for i in range(9)],
                                 "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in lines.drop_spread_lines(docs).collect()}
    assert found == {i: f"own {i}\n{line}" if i else f"own 0\n{passage}\n{line}" for i in range(9)}


def test_encodings_follow_the_path_law():
    """Without replacement, a pair comes out with chance p(a) * p(b) / (1 - p(a))."""
    pieces = {" a": (0, -1.0), "b": (1, -1.0), " ab": (2, -1.5), "a": (3, -2.0), " ": (4, -2.0), "bb": (5, -1.2)}
    vocabulary = segmentations.Vocabulary(pieces, [p.encode() for p in pieces], [0] * 256)
    runs = 20_000
    pairs, chance = Counter(), {}
    for some in segmentations.Sampler(vocabulary).encode(["abb ab"] * runs, np.arange(runs)):
        pairs[tuple(tuple(s[0]) for s in some)] += 1
        chance |= {tuple(s[0]): np.exp(s[1]) for s in some}
    assert sum(chance.values()) == pytest.approx(1)
    for a in chance:
        for b in chance:
            expected = 0 if a == b else chance[a] * chance[b] / (1 - chance[a])
            assert pairs[a, b] / runs == pytest.approx(expected, abs=0.01)


def test_encodings_round_trip(odd, vocabulary):
    encoded = segmentations.sample_encodings(odd, vocabulary)
    rows = encoded.collect()
    assert all(r.restored for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows if r.doc_id == 1}) == segmentations.SAMPLES
    texts = {r.text for r in segmentations.decode_pieces(encoded, vocabulary).collect()}
    assert texts == {t or "" for _, t in ODD}


def test_secrets(spark, odd):
    models = secrets.StringModels(secrets.labelled_samples(odd))
    key = "".join(np.random.default_rng(8).choice(list("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRST23456789"), 40))
    text = f"the_ordinary_identifier_name {key} token = 'abc12345' secret=short AKIAABCDEFGHIJKL {'0a' * 16}"
    base, more = secrets.find_secrets(text, models)
    assert [k for k, _, _ in base] == ["assign", "access", "hex"]
    assert [text[a:b] for _, a, b in more] == [key]
    assert secrets.secret_spans(odd, models).count() == len(ODD)


def test_secrets_inside_paths(odd):
    """Made-up keys behind, between and in front of ordinary words."""
    models = secrets.StringModels(secrets.labelled_samples(odd))
    rng = np.random.default_rng(9)
    missed, folder = 0, "download/reports/production/archive/"
    for _ in range(200):
        one, two = ("".join(rng.choice(list(secrets._ALPHABET[:62]), 24)) for _ in range(2))
        text = f"see {folder}{one}/{folder}{two}"
        spans = [text[a:b] for _, a, b in secrets.find_secrets(text, models)[1]]
        missed += sum(not any(key in s for s in spans) for key in (one, two))
    assert missed <= 4
    assert secrets.find_secrets(f"{folder}monthly_summary_of_orders_2024", models) == ([], [])


def test_toxicity_on_held_out_labels(spark):
    folder = tables_dir("sf0.1")
    docs, labels = read_source(spark, folder, "documents"), read_source(spark, folder, "labels")
    model = toxicity.train(*toxicity.training_sample(docs, labels))
    judged = (toxicity.score_toxicity(docs, model).join(labels, "doc_id")
              .where(toxicity.held_out(F.col("doc_id"))).toPandas())
    found = judged["score"] >= 0.5
    assert found[judged["toxic"] == 1].mean() >= 0.8 and found[judged["toxic"] == 0].mean() <= 0.02
    assert len(model.score([None, "", "x"])) == 3
    assert toxicity.train(["a"], [0]) is None


def test_every_letter_of_a_long_run_is_read():
    groups = {g for w in toxicity._words("good_" * 10 + "vile") for g in toxicity._letter_groups(w)}
    assert {"vil", "ile"} <= groups


def test_windows_cover_every_word():
    lengths = [0, 1, 32, 33, 48, 49, 1000]
    first, starts, ends = toxicity.windows(lengths)
    seen = set()
    for a, e in zip(starts, ends, strict=True):
        seen |= set(range(a, min(a + toxicity.WINDOW, e)))
    assert seen == set(range(sum(lengths))) and len(first) == len(lengths)


def test_next_document_and_fingerprints(spark, odd):
    docs = spark.createDataFrame([(i * 7 % 101, f"t{i}") for i in range(101)], "doc_id long, text string")
    following = {r.doc_id: r.next_text for r in syncmers.with_next(docs, ["text"]).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert following == {i: texts[(i - 1) % 101] for i in texts}
    marks = odd.select("doc_id", syncmers.fingerprint(F.col("text")).alias("mark")).collect()
    by_id = defaultdict(list)
    for r in marks:
        by_id[r.doc_id].append(r.mark)
    assert by_id[1] == by_id[4] and by_id[2] == by_id[3] == [[]]


def test_licences(spark, odd):
    rules = licences.catalogue(spark)
    whole = [s.split("|", 1)[1] for s in licences.SENTENCES.splitlines() if s.startswith("bsd")]
    docs = spark.createDataFrame(
        [(1, "Text.\nReleased under the MIT  License.\nMore"), (2, " ".join(whole).replace(" source", "\nsource")),
         (3, " ".join(whole[::-1])), (4, None)], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in licences.licence_notices(docs, rules).collect()}
    assert found == {(1, "MIT"), (2, "BSD-2-Clause")}
    assert licences.licence_notices(odd, rules).count() == 0


def test_urls(spark):
    pages = spark.createDataFrame(
        [(1, None), (2, "no scheme"), (3, "http://A.Example.NET/en/x?q"), (4, "http://b.net/x"), (5, "http://net"),
         (6, "https://notexample.com/de/"), (7, "https://example.com/de/1"), (8, "http://win-casino.example.info/a"),
         (8, "http://win-casino.example.info/a")], "page_id long, url string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict)
             for r in urls.judge(pages, urls.labelled_urls(spark)).orderBy("page_id").collect()]
    spam = (8, "win-casino.example.info", "/a", None, "block")
    assert found == [
        (1, "", "", None, "allow"), (2, "", "", None, "allow"),
        (3, "a.example.net", "/en/x", "example.net/en/", "allow"), (4, "b.net", "/x", "net/", "block"),
        (5, "net", "", None, "allow"), (6, "notexample.com", "/de/", None, "allow"),
        (7, "example.com", "/de/1", "example.com/de/", "block"), spam, spam]


NOTICES = {
    "MIT": """MIT License

Copyright (c) 2020 Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "GPL-3.0-or-later": """    Copyright (C) 2020  Name

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "BSD-2-Clause": """Copyright (c) 2020, Name

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
}


def test_wrapped_licence_notices(spark):
    """The usual licence files, also as a comment and with other list numbers."""
    texts = [(name, change(text)) for name, text in NOTICES.items() for change in (
        str, lambda t: "/*\n" + re.sub("(?m)^", " * ", t) + "/", lambda t: re.sub(r"(?m)^(\d)\.", r"(\1)", t))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = licences.licence_notices(docs, licences.catalogue(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.notices) for r in found) == [(i, n, 1) for i, (n, _) in enumerate(texts)]
