"""Run a scheduled job from the command line or spark-submit.

    python -m dealerlake daily-refresh --tables /lake/raw --lake /lake/published --day 2026-03-01
    python -m dealerlake ingest-feeds --landing /landing --lake /lake/published --tables /lake/raw
    python -m dealerlake clean-all --tables /lake/raw --lake /lake/published
    python -m dealerlake refresh-marts --tables /lake/raw --lake /lake/published

Prints the job's result table.
"""

from __future__ import annotations

import argparse

from dealerlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dealerlake")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("daily-refresh", "ingest-feeds", "clean-all", "refresh-marts"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of the raw Parquet tables")
        p.add_argument("--lake", required=True, help="folder of the published tables")
        p.add_argument("--as-of", default=None, help="business date, YYYY-MM-DD")
        p.add_argument("--run-ts", default=None, help="audit time, YYYY-MM-DD HH:MM:SS")
        if name in ("daily-refresh", "ingest-feeds"):
            p.add_argument("--day", default=None, help="feed date, YYYY-MM-DD or YYYYMMDD")
        if name == "ingest-feeds":
            p.add_argument("--landing", required=True, help="landing folder of feed files")
            p.add_argument("--archive", default=None, help="folder for applied files")
            p.add_argument("--file", default=None, help="load this one feed file instead")
    args = parser.parse_args(argv)
    spark = build_session(f"dealerlake-{args.job}")

    if args.job == "daily-refresh":
        from dealerlake.plans.refresh import daily_refresh
        out = daily_refresh(spark, args.tables, day=args.day, as_of=args.as_of,
                            run_ts=args.run_ts, lake_dir=args.lake)
    elif args.job == "ingest-feeds":
        from dealerlake.plans.feeds import ingest_landed_feeds
        out = ingest_landed_feeds(spark, args.landing, args.lake, args.tables, day=args.day,
                                  archive_dir=args.archive, run_ts=args.run_ts, path=args.file)
    elif args.job == "clean-all":
        from dealerlake.plans.cleaning import clean_all
        out = clean_all(spark, args.tables, as_of=args.as_of, run_ts=args.run_ts, lake_dir=args.lake)
    else:
        from dealerlake.plans.marts import dm_aftersales_summary, dm_sales_summary
        dm_sales_summary(spark, args.tables, run_ts=args.run_ts, lake_dir=args.lake).show()
        out = dm_aftersales_summary(spark, args.tables, run_ts=args.run_ts, lake_dir=args.lake)
    out.show(truncate=False)


if __name__ == "__main__":
    main()
