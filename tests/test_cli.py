"""The command line runs the scheduled jobs."""

from __future__ import annotations

from dealerlake.__main__ import main
from dealerlake.sinks.snapshots import Lake


def test_clean_all_from_the_command_line(spark, sf0001, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    main(["clean-all", "--tables", sf0001, "--lake", lake, "--run-ts", "2026-12-31 06:00:00"])
    out = capsys.readouterr().out
    for name in ("customers_clean", "sales_clean", "after_sales_clean"):
        assert name in out
        table = Lake(spark, lake).table(name).read()
        assert table.count() == spark.read.parquet(f"{sf0001}/{name.replace('_clean', '_raw')}.parquet").count()
