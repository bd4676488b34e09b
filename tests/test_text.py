"""Rendering: timestamps as UTC text, padding that never cuts, HTML escaping, report lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from serialstore.functions.text import fixed_width_line, html_escape, pad_left, pad_right, timestamp_text


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("out")).collect()[0]["out"]


def test_timestamp_text_whole_second_and_fraction(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    assert _one(spark, timestamp_text(F.col("t")), "t TIMESTAMP", (base,)) == "2024-01-01 00:00:00+00:00"
    later = base + dt.timedelta(milliseconds=120)
    assert _one(spark, timestamp_text(F.col("t")), "t TIMESTAMP", (later,)) == "2024-01-01 00:00:00.120000+00:00"


def test_timestamp_text_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-03-10 07:30:00.000001 UTC' AS t")
        assert df.select(timestamp_text(F.col("t"))).collect()[0][0] == "2024-03-10 07:30:00.000001+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_padding_keeps_long_values_and_counts_code_points(spark):
    schema = "s STRING"
    assert _one(spark, pad_left(F.col("s"), 3), schema, ("1234",)) == "1234"
    assert _one(spark, pad_right(F.col("s"), 5), schema, ("Лев",)) == "Лев  "
    assert _one(spark, pad_right(F.col("s"), 3), schema, ("😀",)) == "😀  "


def test_html_escape(spark):
    assert _one(spark, html_escape(F.col("s")), "s STRING", ("<b>&\"'",)) == "&lt;b&gt;&amp;&quot;&#x27;"


def test_report_line_layout(spark):
    row = (7, "Имя", "reader@example.org", 51)
    df = spark.createDataFrame([row], "id BIGINT, n STRING, e STRING, a INT")
    line = df.select(fixed_width_line([F.col("id"), F.col("n"), F.col("e"), F.col("a")])).collect()[0][0]
    assert line == "  7  Имя                  reader@example.org      51"
    assert len(line) == 52


def test_report_line_null_age_and_long_values(spark):
    row = (1234, "x" * 25, "e@x", None)
    df = spark.createDataFrame([row], "id BIGINT, n STRING, e STRING, a INT")
    line = df.select(fixed_width_line([F.col("id"), F.col("n"), F.col("e"), F.col("a")])).collect()[0][0]
    assert line == "1234  " + "x" * 25 + " " + "e@x".ljust(22) + "    "


def test_last_microsecond_of_the_last_year(spark):
    row = spark.sql("select timestamp'9999-12-31 23:59:59.999999' as t").select(timestamp_text(F.col("t"))).head()
    assert row[0] == "9999-12-31 23:59:59.999999+00:00"
