"""Properties of the jobs: repartitioning, totals, idempotence, parsing."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealerlake.functions import parse_grouped_number
from dealerlake.plans import cleaning, feeds, marts
from dealerlake.sources.tables import read_table
from tests.compare import rows_of_spark

RUN_TS = dt.datetime(2026, 12, 31)


def test_cleaning_survives_repartitioning(spark, sf001):
    sales = read_table(spark, sf001, "sales_raw")
    a = cleaning.clean_sales_frame(sales, RUN_TS)
    b = cleaning.clean_sales_frame(sales.repartition(7, "vin").sortWithinPartitions(F.rand(3)), RUN_TS)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert a.count() == sales.count()


def test_mart_total_equals_valid_sales(spark, sf001):
    sales = read_table(spark, sf001, "sales_raw")
    valid = cleaning.valid_sales(sales)
    mart = marts.sales_mart_frame(valid, RUN_TS)
    assert (mart.agg(F.sum("total")).collect()[0][0]
            == valid.agg(F.sum("price_clean")).collect()[0][0])


def test_applying_the_feeds_twice_changes_nothing_but_stamps(spark, sf001):
    base = read_table(spark, sf001, "customer_addresses")
    lines = read_table(spark, sf001, "address_feed_lines")
    once, _ = feeds.replay(base, lines, RUN_TS)
    once = once.persist()
    twice, _ = feeds.replay(once, lines, RUN_TS + dt.timedelta(days=1))
    cols = ["id", "customer_id", "address", "city", "province", "created_at"]
    assert rows_of_spark(once, cols) == rows_of_spark(twice, cols)
    once.unpersist()


def model_price(text):
    """What the price rule means, in plain Python."""
    if text is None:
        return None
    digits = text.replace(".", "").replace(",", "").strip()
    if not re.fullmatch(r"[+-]?[0-9]+", digits):
        return None
    value = int(digits)
    return value if -2**63 <= value < 2**63 else None


PRICE_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" \t.,+-0123456789Rpe", max_size=14),
    st.integers(min_value=-10**12, max_value=10**12).map(lambda n: f"{n:,}".replace(",", ".")),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(PRICE_TEXT, min_size=1, max_size=40))
def test_price_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_grouped_number("v")).collect()]
    assert got == [model_price(v) for v in values]


def model_dob(text, as_of=dt.date(2026, 12, 31)):
    """The birth-date rule in plain Python: the first of four spellings that
    fits the trimmed value, then only years after 1920 up to as_of."""
    if text is None:
        return None
    t = text.strip()
    for shape, fmt in ((r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
                       (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
                       (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
                       (r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y")):
        if re.fullmatch(shape, t):
            try:
                d = dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
            return d if d.year > 1920 and d <= as_of else None
    return None


DOB_TEXT = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31)).flatmap(
        lambda d: st.sampled_from([f"{d:%Y-%m-%d}", f"{d.year}-{d.month}-{d.day}", f"{d:%Y/%m/%d}",
                                   f"{d:%d/%m/%Y}", f"{d.day}-{d.month}-{d.year}", f"{d:%m/%d/%Y}",
                                   f" {d:%d-%m-%Y}\t", f"{d:%y-%m-%d}"])),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(DOB_TEXT, min_size=1, max_size=40))
def test_birth_date_parsing_matches_the_rule(spark, values):
    from dealerlake.functions import parse_date_multi, within_date_range
    df = spark.createDataFrame([(v,) for v in values], "v string")
    expr = within_date_range(parse_date_multi("v"), dt.date(2026, 12, 31))
    assert [r[0] for r in df.select(expr).collect()] == [model_dob(v) for v in values]


def model_type(name):
    if name is None:
        return "UNKNOWN"
    words = name.upper().split()
    forms = {"PT", "CV", "UD", "KOPERASI", "YAYASAN", "FIRMA", "LTD", "LLC"}
    return "CORPORATE" if forms & set(words) else "INDIVIDUAL"


NAME_TEXT = st.one_of(st.none(), st.lists(
    st.sampled_from(["pt", "PT.", "Cv", "ud", "Koperasi", "firma", "Ltd.", "llc", "Sinar",
                     "Tani", "é", "", " ", "\t"]), max_size=5).map(" ".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(NAME_TEXT, min_size=1, max_size=40))
def test_customer_type_matches_the_rule(spark, values):
    from dealerlake.functions import customer_type
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(customer_type("v")).collect()] == [model_type(v) for v in values]
