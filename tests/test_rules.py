"""Business rules on small rows built by the tests, odd rows included.

All names, VINs and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.functions import (customer_type, format_address, parse_date_multi,
                                  parse_grouped_number, price_class, service_priority,
                                  strip_ws, within_date_range)
from dealerlake.plans.cleaning import (clean_after_sales_frame, clean_customers_frame,
                                       clean_sales_frame)
from dealerlake.plans.marts import (aftersales_mart_frame, known_visit_counts,
                                    sales_mart_frame)
from dealerlake.plans.cleaning import valid_sale_values, valid_sales

AS_OF = dt.date(2026, 12, 31)
RUN_TS = dt.datetime(2026, 12, 31)
D = dt.date
TS = dt.datetime


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_dates_by_first_fitting_format(spark):
    df = one_col(spark, ["14-01-1995", "1998-8-4", "03/04/1995", " 1990/2/3\t", "01/14/1995",
                         "31/02/1995", "98-08-04", "1998-08-04 10:00:00", "", "   ", None,
                         "1998-008-04", "0000-00-00", "unknown", "-"])
    assert column(df, parse_date_multi("v")) == [
        D(1995, 1, 14), D(1998, 8, 4), D(1995, 4, 3), D(1990, 2, 3), None,
        None, None, None, None, None, None, None, None, None, None]


def test_date_range_is_after_1920_and_not_after_as_of(spark):
    df = one_col(spark, [D(1920, 12, 31), D(1921, 1, 1), AS_OF, D(2027, 1, 1)], "date")
    assert column(df, within_date_range("v", AS_OF)) == [None, D(1921, 1, 1), AS_OF, None]


def test_customer_type_by_whole_words(spark):
    # "CV Sentosa" is separated by a non-breaking space, also white space.
    df = one_col(spark, ["pt sinar", "Acme llc", "Koperasi Tani", "PT. Sinar", "Optima", "",
                         None, "\tCV Sentosa", "Toko UDara", "yayasan"])
    assert column(df, customer_type("v")) == [
        "CORPORATE", "CORPORATE", "CORPORATE", "INDIVIDUAL", "INDIVIDUAL", "INDIVIDUAL",
        "UNKNOWN", "CORPORATE", "INDIVIDUAL", "CORPORATE"]


def test_grouped_numbers(spark):
    df = one_col(spark, ["350,000,000", "1,250.50", "-5.000", "+7", "Rp 5.000", "1 000", "",
                         None, "1e3", " 12.000 ", "N/A", "99999999999999999999", "12,00"])
    assert column(df, parse_grouped_number("v")) == [
        350000000, 125050, -5000, 7, None, None, None, None, None, 12000, None, None, 1200]


def test_price_classes_and_priorities(spark):
    prices = one_col(spark, [99_999_999, 100_000_000, 250_000_000, 250_000_001, 400_000_000,
                             400_000_001, None], "bigint")
    assert column(prices, price_class("v")) == [
        "UNKNOWN", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "UNKNOWN"]
    visits = one_col(spark, [0, 4, 5, 10, 11], "int")
    assert column(visits, service_priority("v")) == ["LOW", "LOW", "MED", "MED", "HIGH"]


def test_address_format_skips_blank_parts(spark):
    df = spark.createDataFrame([("A", "  ", "C"), (None, None, None), (" x ", "", None)],
                               "a string, b string, c string")
    assert column(df, format_address("a", "b", "c")) == ["A, C", "", "x"]


def test_strip_removes_unicode_white_space(spark):
    df = one_col(spark, ["\t a b  \n", "　x ", None, "   "])
    assert column(df, strip_ws("v")) == ["a b", "x", None, ""]


# ---------------------------------------------------------------- golden scenario

# A made-up dealer: two private buyers, a workshop firm and a visitor who never bought.
CUSTOMERS = [
    (11, "Rukmini Tan", "17-08-1979", None), (12, "CV Bengkel Laut", "-", None),
    (13, "Oskar", None, None), (14, "Yohana", "1988-12-01", None),
]
SALES = [
    ("WX10", 12, "ORCA", D(2023, 11, 30), "99,000,000", TS(2023, 12, 1, 8)),
    ("WX11", 12, "ORCA", D(2023, 11, 30), "99.000.000", TS(2023, 12, 1, 7)),
    ("WX12", 12, "ORCA", D(2023, 11, 30), "99000000", TS(2023, 12, 2, 7)),
    ("WX20", 11, "HERON", D(2024, 1, 9), "180.500.000", TS(2024, 1, 9, 12)),
    ("WX21", 14, "HERON", D(2024, 1, 25), "210.000.000", TS(2024, 1, 26, 12)),
    ("WX22", 11, "HERON", D(2024, 1, 25), "TBD", TS(2024, 1, 26, 13)),
    ("WX30", 14, "EGRET", D(2024, 1, 31), "455.250.000", TS(2024, 2, 3, 12)),
]
VISITS = [
    *[(f"S{n}", "WX11", 12, "ORCA", D(2024, 1 + n, 5), "PM", None) for n in range(6)],
    ("S6", "WX20", 13, "HERON", D(2024, 6, 2), "GR", None),
    ("S7", "WX20", 13, "HERON", D(2025, 6, 2), "GR", None),
    ("S8", "QQ99", 14, "HERON", D(2025, 2, 2), "BP", None),
    ("S9", "WX30", 77, "EGRET", D(2025, 2, 3), "PM", None),
]
ADDRESSES = [
    (5, 12, "Dermaga 9", " ", "Maluku", None, None),
    (8, 14, "Gang Sawo 21", "Malang", "Jawa Timur", None, None),
]


def frames(spark):
    return (spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS_RAW),
            spark.createDataFrame(SALES, schemas.SALES_RAW),
            spark.createDataFrame(VISITS, schemas.AFTER_SALES_RAW),
            spark.createDataFrame(ADDRESSES, schemas.CUSTOMER_ADDRESSES))


def test_golden_customers(spark):
    customers, *_ = frames(spark)
    got = {r.id: (r.dob_clean, r.dob_flag, r.customer_type)
           for r in clean_customers_frame(customers, AS_OF, RUN_TS).collect()}
    assert got == {
        11: (D(1979, 8, 17), "OK", "INDIVIDUAL"), 12: (None, "INVALID_VALUE", "CORPORATE"),
        13: (None, "NULL", "INDIVIDUAL"), 14: (D(1988, 12, 1), "OK", "INDIVIDUAL")}


def test_golden_sales_and_mart(spark):
    _, sales, *_ = frames(spark)
    got = {r.vin: (r.price_clean, r.is_duplicate) for r in clean_sales_frame(sales, RUN_TS).collect()}
    assert got == {
        "WX10": (99000000, True), "WX11": (99000000, False), "WX12": (99000000, True),
        "WX20": (180500000, False), "WX21": (210000000, False), "WX22": (None, False),
        "WX30": (455250000, False)}
    expected = [("2023-11", "UNKNOWN", "ORCA", 99000000), ("2024-01", "HIGH", "EGRET", 455250000),
                ("2024-01", "LOW", "HERON", 390500000)]
    for valid in (valid_sales(sales), valid_sale_values(sales)):
        assert sorted((r.periode, r["class"], r.model, r.total)
                      for r in sales_mart_frame(valid, RUN_TS).collect()) == expected


def test_monthly_mart_reads_sales_once(spark, sf0001):
    from dealerlake.plans import marts
    plan = marts.sales_mart_from_raw(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_golden_visits_and_mart(spark):
    customers, sales, visits, addresses = frames(spark)
    flags = {r.service_ticket: r.vin_in_sales
             for r in clean_after_sales_frame(visits, sales, RUN_TS).collect()}
    assert flags == {**{f"S{n}": True for n in range(8)}, "S8": False, "S9": True}
    mart = aftersales_mart_frame(known_visit_counts(visits, sales), customers, addresses, RUN_TS)
    assert sorted((r.periode, r.vin, r.customer_name, r.address, r.count_service, r.priority)
                  for r in mart.collect()) == [
        ("2024", "WX11", "CV Bengkel Laut", "Dermaga 9, Maluku", 6, "MED"),
        ("2024", "WX20", "Oskar", "", 1, "LOW"), ("2025", "WX20", "Oskar", "", 1, "LOW")]


def test_duplicates_on_parsed_price_nulls_and_identical_rows(spark):
    rows = [
        ("A1", 1, "M", D(2025, 1, 1), "1.000", TS(2025, 1, 1)),
        ("A2", 1, "M", D(2025, 1, 1), "1,000", TS(2025, 1, 2)),
        ("B1", 2, "M", D(2025, 1, 1), "N/A", TS(2025, 1, 1)),
        ("B2", 2, "M", D(2025, 1, 1), "TBD", TS(2025, 1, 2)),
        ("C1", 3, "m", D(2025, 1, 1), "5", TS(2025, 1, 1)),
        ("C2", 3, "M", D(2025, 1, 1), "5", TS(2025, 1, 1)),
        ("E1", None, None, None, None, None),
        ("E1", None, None, None, None, None),
        ("E1", None, None, None, None, None),
        ("F2", 4, "M", D(2025, 1, 1), "9", None),
        ("F1", 4, "M", D(2025, 1, 1), "9", TS(2025, 1, 5)),
    ]
    clean = clean_sales_frame(spark.createDataFrame(rows, schemas.SALES_RAW), RUN_TS).collect()
    flags = sorted((r.vin, r.is_duplicate) for r in clean)
    assert flags == sorted([("A1", False), ("A2", True), ("B1", False), ("B2", True),
                            ("C1", False), ("C2", False), ("E1", False), ("E1", True),
                            ("E1", True), ("F1", False), ("F2", True)])
    assert len(clean) == len(rows)


def test_membership_is_exact_and_null_safe(spark):
    sales = spark.createDataFrame([("V1", 1, "M", None, "1", None), ("DUP", 1, "M", None, "1", None),
                                   ("V1", 2, "M", None, "1", None)], schemas.SALES_RAW)
    visits = spark.createDataFrame([("T1", "V1", 1, None, None, None, None),
                                    ("T2", "DUP", 1, None, None, None, None),
                                    ("T3", "v1", 1, None, None, None, None),
                                    ("T4", None, 1, None, None, None, None)], schemas.AFTER_SALES_RAW)
    got = {r.service_ticket: r.vin_in_sales
           for r in clean_after_sales_frame(visits, sales, RUN_TS).collect()}
    assert got == {"T1": True, "T2": True, "T3": False, "T4": False}
    with_null = sales.unionByName(spark.createDataFrame([(None, 3, "M", None, "1", None)],
                                                        schemas.SALES_RAW))
    got = {r.service_ticket: r.vin_in_sales
           for r in clean_after_sales_frame(visits, with_null, RUN_TS).collect()}
    assert got["T4"] is True and len(got) == 4


def test_aftersales_mart_edge_cases(spark):
    customers = spark.createDataFrame([(1, "Ani", None, None), (2, "Ani ", None, None)],
                                      schemas.CUSTOMERS_RAW)
    sales = spark.createDataFrame([("V1", 1, "M", None, "1", None)], schemas.SALES_RAW)
    visits = spark.createDataFrame([
        ("T1", "V1", 1, None, D(2025, 1, 1), None, None),
        (None, "V1", 1, None, D(2025, 2, 1), None, None),
        ("T2", "V1", 2, None, D(2025, 3, 1), None, None),
        ("T3", "V1", 99, None, D(2025, 3, 1), None, None),
        (None, "V1", 1, None, D(2024, 3, 1), None, None),
    ], schemas.AFTER_SALES_RAW)
    addresses = spark.createDataFrame([(10, 2, " Jl X ", "", None, None, None)],
                                      schemas.CUSTOMER_ADDRESSES)
    mart = aftersales_mart_frame(known_visit_counts(visits, sales), customers, addresses, RUN_TS)
    assert sorted((r.periode, r.customer_name, r.address, r.count_service)
                  for r in mart.collect()) == [
        ("2024", "Ani", "", 0), ("2025", "Ani", "", 1), ("2025", "Ani ", "Jl X", 1)]
    # A third customer spelt "ÁNI  " without an address joins customer 1's
    # group when case, accents and trailing spaces are ignored.
    customers = customers.unionByName(spark.createDataFrame([(3, "ÁNI  ", None, None)],
                                                            schemas.CUSTOMERS_RAW))
    visits = visits.unionByName(spark.createDataFrame([("T4", "V1", 3, None, D(2025, 5, 1), None, None)],
                                                      schemas.AFTER_SALES_RAW))
    ci = aftersales_mart_frame(known_visit_counts(visits, sales), customers, addresses, RUN_TS,
                               collation="UNICODE_CI_AI_RTRIM")
    assert sorted((r.periode, r.customer_name, r.address, r.count_service) for r in ci.collect()) == [
        ("2024", "Ani", "", 0), ("2025", "Ani", "", 2), ("2025", "Ani ", "Jl X", 1)]


def test_no_python_evaluation_in_plans(spark, sf001):
    from dealerlake.plans import marts, reports
    for df in (marts.sales_mart_from_raw(spark, sf001), marts.aftersales_mart_from_raw(spark, sf001),
               reports.customer_lifetime_summary(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
