"""The operational database: parallel extracts and atomic mart exports.

Reads split a table into ranges that executors fetch in parallel: by a
numeric key when the table has one, else by month of an entry timestamp.
Exports write a staging table in parallel, then swap it for the live
table with one atomic RENAME TABLE, so readers never see an empty or
half-loaded mart. Both need a JDBC URL and driver for the database.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from dealerlake import schemas

# How each raw table is split for a parallel read: a numeric key, or None
# to split by month of created_at (the sales and visit tables have no key).
SPLIT_COLUMNS: dict[str, str | None] = {
    "customers_raw": "id",
    "customer_addresses": "id",
    "sales_raw": None,
    "after_sales_raw": None,
}


def _scalar(spark: SparkSession, url: str, sql: str, properties: dict[str, str]):
    """One value from a query the database runs itself (pushed down)."""
    return spark.read.jdbc(url, f"({sql}) q", properties=properties).collect()[0][0]


def month_predicates(first: _dt.datetime | None, last: _dt.datetime | None,
                     column: str = "created_at") -> list[str]:
    """WHERE clauses covering every row once: one per calendar month from
    first to last, plus one for nulls."""
    preds = [f"{column} IS NULL"]
    if first is None or last is None:
        return preds + [f"{column} IS NOT NULL"]
    year, month = first.year, first.month
    start = f"{year:04d}-{month:02d}-01 00:00:00"
    preds.append(f"{column} < '{start}'")
    while (year, month) <= (last.year, last.month):
        nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
        end = f"{nxt_year:04d}-{nxt_month:02d}-01 00:00:00"
        preds.append(f"{column} >= '{start}' AND {column} < '{end}'")
        year, month, start = nxt_year, nxt_month, end
    preds.append(f"{column} >= '{start}'")
    return preds


def read_table_parallel(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                        split_column: str | None, partitions: int = 64) -> DataFrame:
    """Read a whole database table in parallel ranges, cast to its declared
    schema."""
    if split_column:
        lo = _scalar(spark, url, f"SELECT MIN({split_column}) FROM {table}", properties)
        hi = _scalar(spark, url, f"SELECT MAX({split_column}) FROM {table}", properties)
        if lo is None:
            df = spark.read.jdbc(url, table, properties=properties)
        else:
            df = spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo),
                                 upperBound=int(hi) + 1, numPartitions=partitions,
                                 properties=properties)
    else:
        first = _scalar(spark, url, f"SELECT MIN(created_at) FROM {table}", properties)
        last = _scalar(spark, url, f"SELECT MAX(created_at) FROM {table}", properties)
        df = spark.read.jdbc(url, table, predicates=month_predicates(first, last),
                             properties=properties)
    declared = schemas.DECLARED.get(table)
    return schemas.conform(df, declared) if declared is not None else df


MART_DDL: dict[str, str] = {
    "dm_sales_summary": (
        "periode VARCHAR(7) NOT NULL, class VARCHAR(10) NOT NULL, model VARCHAR(50) NOT NULL, "
        "total BIGINT NOT NULL, updated_at DATETIME NOT NULL, PRIMARY KEY (periode, class, model)"),
    "dm_aftersales_summary": (
        "periode VARCHAR(4) NOT NULL, vin VARCHAR(20) NOT NULL, customer_name VARCHAR(100), "
        "address TEXT, count_service INT NOT NULL, priority VARCHAR(10) NOT NULL, "
        "updated_at DATETIME NOT NULL, PRIMARY KEY (periode, vin)"),
}


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run DDL statements on one driver-side JDBC connection, in order."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
    finally:
        conn.close()


def export_mart(spark: SparkSession, url: str, properties: dict[str, str], name: str,
                rows: DataFrame, publishable: bool) -> bool:
    """Replace a mart table's contents in one step, or leave it untouched.

    The table is created if absent. The rows are written in parallel to a
    fresh staging table, which one RENAME TABLE then swaps for the live
    one; the old contents are dropped afterwards.
    """
    ddl = MART_DDL[name]
    _execute(spark, url, properties, [f"CREATE TABLE IF NOT EXISTS {name} ({ddl})"])
    if not publishable:
        return False
    staging, old = f"{name}__staging", f"{name}__old"
    _execute(spark, url, properties, [f"DROP TABLE IF EXISTS {staging}",
                                      f"CREATE TABLE {staging} ({ddl})"])
    declared = schemas.DECLARED[name]
    (schemas.conform(rows, declared).write.mode("append")
     .option("batchsize", 10000).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, staging, properties=properties))
    _execute(spark, url, properties, [
        f"DROP TABLE IF EXISTS {old}",
        f"RENAME TABLE {name} TO {old}, {staging} TO {name}",
        f"DROP TABLE {old}"])
    return True


def export_marts_to_database(spark: SparkSession, tables_dir: str, url: str,
                             properties: dict[str, str], run_ts=None) -> DataFrame:
    """Compute both marts and replace each database table whose key check
    passes; one row per mart with rows computed and whether it was written."""
    from dealerlake.config import resolve_run_ts
    from dealerlake.operators.constraints import violations
    from dealerlake.plans.marts import aftersales_mart_from_raw, sales_mart_from_raw

    run_ts = resolve_run_ts(run_ts)
    report = []
    for name, build in (("dm_sales_summary", sales_mart_from_raw),
                        ("dm_aftersales_summary", aftersales_mart_from_raw)):
        rows = build(spark, tables_dir, run_ts).persist()
        count = rows.count()
        clean = violations(rows, schemas.CONSTRAINTS[name]).limit(1).count() == 0
        written = export_mart(spark, url, properties, name, rows, clean)
        rows.unpersist()
        report.append((name, count, written))
    return spark.createDataFrame(report, "table_name string, rows bigint, written boolean")

