"""Row checks against a table's rules, and whole-run verdicts.

A load rejects a client run as a whole when any of its arrivals breaks a rule,
so the checks produce per-row flags and a per-run aggregate.  All of it is
built-in column expressions (no Python per row) and the per-run verdict is a
partial-then-final aggregate, so a run holding a third of all rows is combined
on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstore.spec import TableSpec

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def trailing_space_cut(col: Column, limit: int) -> Column:
    """Cut a text longer than ``limit`` code points to ``limit`` when the excess is only spaces.

    Mirrors how a VARCHAR(n) column stores an overlong value whose tail is blank.
    Only U+0020 counts as a space; tabs and other blanks do not.
    """
    return F.when(
        (F.length(col) > limit) & (F.length(F.rtrim(col)) <= limit),
        F.substring(col, 1, limit),
    ).otherwise(col)


def violation_rules(spec: TableSpec, exclude: tuple[str, ...] = ()) -> list[tuple[str, Column]]:
    """(rule name, condition) pairs for one arrival against ``spec``.

    ``exclude`` names columns not checked for nulls here, such as the serial id
    (drawn by the load) and columns the load fills with the run's load time.
    """
    rules: list[tuple[str, Column]] = []
    for name in spec.required:
        if name in exclude or name in spec.load_time or name == spec.serial:
            continue
        rules.append((f"{name}_null", F.col(name).isNull()))
    for name, limit in spec.max_length.items():
        rules.append((f"{name}_too_long", F.length(F.rtrim(F.col(name))) > limit))
    for name in spec.int32:
        c = F.col(name)
        rules.append(
            (f"{name}_out_of_range", c.isNotNull() & ((c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))))
        )
    return rules


def with_violations(df: DataFrame, spec: TableSpec, flag_col: str = "bad") -> DataFrame:
    """Add ``flag_col``: true when the arrival breaks any rule of ``spec``."""
    conds = [F.coalesce(cond, F.lit(False)) for _, cond in violation_rules(spec)]
    flag = F.lit(False)
    for cond in conds:
        flag = flag | cond
    return df.withColumn(flag_col, flag)


def violations(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("seq", "run_id")) -> DataFrame:
    """One row per (arrival, rule broken): the ``keep`` columns plus ``rule``."""
    names = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in violation_rules(spec)]
    )
    broken = F.filter(names, lambda r: r.isNotNull())
    return df.select(*keep, F.explode(broken).alias("rule"))


def run_verdicts(flagged: DataFrame, run_col: str = "run_id", flag_col: str = "bad") -> DataFrame:
    """Per run: ``rows`` (arrivals), ``bad_rows`` and ``accepted`` (no bad arrival)."""
    return flagged.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(flag_col).cast("long")).alias("bad_rows"),
    ).withColumn("accepted", F.col("bad_rows") == 0)


def apply_cuts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the trailing-space cut to every length-limited column of ``spec``."""
    for name, limit in spec.max_length.items():
        if name in df.columns:
            df = df.withColumn(name, trailing_space_cut(F.col(name), limit))
    return df
