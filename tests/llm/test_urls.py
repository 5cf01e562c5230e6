"""Mined address rules on addresses that no labelled row holds. All hosts are made up for the test."""

from __future__ import annotations

from dealerlake.llm import urls

UNWANTED = ["free-bets.example.org", "www.royal-casino.example.org/win", "hot-sex-cams.example.org", "a.tracker.example.org",
            "buy.cheap-pills.example.org/order", "torrents4.example.org/torrent/1", "seo-backlinks.example.org",
            "adult-only.example.org", "payday-now.example.org", "online-poker.example.org/en"]
WANTED = ["free-books.example.org", "www.royal-museum.example.org/win", "summer-school.example.org", "a.b.example.org",
          "buy.cheap-bread.example.org/order", "unheard-of.example.org/en/best", "farm-shop.example.org",
          "the-new-club.example.org", "win-big.example.org", "x.example.org"]


def test_unseen_addresses(spark):
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(UNWANTED + WANTED)], "page_id long, url string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS token")
    found = {r.page_id: r.verdict for r in urls.judge(pages, urls.labelled_urls(spark)).collect()}
    assert [found[i] for i in range(len(found))] == ["block"] * len(UNWANTED) + ["allow"] * len(WANTED)
    assert urls.judge(pages.limit(0), urls.labelled_urls(spark)).count() == 0


def test_rules_are_pruned(spark):
    rules = urls.mine_rules(urls.labelled_urls(spark)).collect()
    assert all(r.confidence >= urls.MIN_CONFIDENCE and r.support >= urls.MIN_SUPPORT for r in rules)
    shared = set(urls.SHARED_WORDS.split())
    assert not any(set(r.tokens) <= shared for r in rules)
