"""Range splitting for parallel database reads (no database needed)."""

from __future__ import annotations

import datetime as dt

from dealerlake.sources.jdbc import month_predicates


def test_month_predicates_cover_every_row_once():
    preds = month_predicates(dt.datetime(2025, 11, 3), dt.datetime(2026, 2, 1))
    assert preds == [
        "created_at IS NULL",
        "created_at < '2025-11-01 00:00:00'",
        "created_at >= '2025-11-01 00:00:00' AND created_at < '2025-12-01 00:00:00'",
        "created_at >= '2025-12-01 00:00:00' AND created_at < '2026-01-01 00:00:00'",
        "created_at >= '2026-01-01 00:00:00' AND created_at < '2026-02-01 00:00:00'",
        "created_at >= '2026-02-01 00:00:00' AND created_at < '2026-03-01 00:00:00'",
        "created_at >= '2026-03-01 00:00:00'",
    ]


def test_empty_table_reads_in_two_ranges():
    assert month_predicates(None, None) == ["created_at IS NULL", "created_at IS NOT NULL"]
