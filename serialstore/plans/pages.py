"""Web pages of users and visits: escaped HTML rows in id order, and one page of the users listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.functions.text import html_escape, html_row, text_or_empty, timestamp_text
from serialstore.operators.reads import ordered, page
from serialstore.plans.common import given_table, write_ordered_text
from serialstore.session import cut_lineage, workspace
from serialstore.spec import USERS, VISITS

# Header cells of the users page table (id, full name, email, age, created).
PAGE_HEADER = ["id", "ФИО", "Email", "Возраст", "Создан"]

# The page served when no other is asked for.
DEFAULT_OFFSET = 100
DEFAULT_SIZE = 25


def users_html_rows(users: DataFrame, escape: bool = True) -> DataFrame:
    """(pos, html): pos 0 is the header row, then one ``<tr>`` per user by ascending id."""
    text = html_escape if escape else (lambda c: c)
    ranked = ordered(users, "id")
    body = ranked.select(
        "pos",
        html_row(
            [
                F.col("id").cast("string"),
                text(F.col("full_name")),
                text(F.col("email")),
                text_or_empty(F.col("age")),
                timestamp_text(F.col("created_at")),
            ]
        ).alias("html"),
    )
    spark = users.sparkSession
    header = spark.range(1).select(
        F.lit(0).cast("long").alias("pos"), html_row([F.lit(h) for h in PAGE_HEADER], tag="th").alias("html")
    )
    return header.unionByName(body)


def users_html_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table as page rows, also written as ordered text files."""
    rows = cut_lineage(users_html_rows(given_table(spark, USERS, data_dir)))
    write_ordered_text(rows, "pos", "html", f"{workspace(spark, 'users_page')}/rows")
    return rows


def visits_html_rows(visits: DataFrame) -> DataFrame:
    """(pos, html): pos 0 is the header row, then one ``<tr>`` per visit by ascending id."""
    cells = [F.col("id").cast("string"), html_escape(F.col("message")), timestamp_text(F.col("created_at"))]
    body = ordered(visits, "id").select("pos", html_row(cells).alias("html"))
    names = [F.lit(name) for name in VISITS.columns]
    header = visits.sparkSession.range(1).select(F.col("id").alias("pos"), html_row(names, tag="th").alias("html"))
    return header.unionByName(body)


def visits_html_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit log as rows of a web page, also written as ordered text files."""
    rows = cut_lineage(visits_html_rows(given_table(spark, VISITS, data_dir)))
    write_ordered_text(rows, "pos", "html", f"{workspace(spark, 'visits_page')}/rows")
    return rows


def users_page_window(
    spark: SparkSession, data_dir: str, offset: int = DEFAULT_OFFSET, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Users ranked ``offset + 1 .. offset + size`` by id, with their rank as ``pos``."""
    return page(given_table(spark, USERS, data_dir), "id", offset, size)
