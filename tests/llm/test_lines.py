"""Line removal on mixed line ends and odd tables. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealerlake.llm import lines

NOTICE = "Please accept all cookies of this site."


def test_line_ends_make_no_difference(spark):
    rows = [(1, "a", f"First story.\n{NOTICE}\n"), (2, "b", f"Second story.\r\n{NOTICE}\r\nEnd.\r\n"), (3, "c", f"\t{NOTICE} \nThird.")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in lines.drop_spread_lines(docs).collect()}
    assert found == {1: rows[0][2], 2: "Second story.\r\nEnd.\r\n", 3: "Third."}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, NOTICE), (1, None, NOTICE), (2, "b", f"{NOTICE}\n" * 3000 + "x"), (3, "c", None), (None, "d", NOTICE)],
                                 "doc_id long, source string, text string").select("*", *[F.lit(0).alias(c) for c in ("line", "site", "drop", "doc")])
    found = sorted(((str(r.doc_id), r.text, r.line) for r in lines.drop_spread_lines(docs).collect()), key=str)
    assert found == [("1", NOTICE, 0), ("1", NOTICE, 0), ("2", "x", 0), ("3", None, 0), ("None", NOTICE, 0)]
    assert lines.drop_spread_lines(docs.limit(0)).count() == 0
