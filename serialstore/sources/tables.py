"""Durable Parquet tables made of write segments.

A table is a folder.  Every write job (the create, each load commit, each
streaming batch, each concurrent writer) writes its own new sub-folder
``segment=<name>``, so two writers never share an output folder or a commit
area, and a table can be appended to by several jobs at once.  Readers see the
table through the declared schema only: the ``segment`` folder names and any
extra provenance columns in the files (such as ``run_id`` and ``seq``) stay out
of the result.  Folders starting with ``_`` (load logs) are not data.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.spec import TableSpec

SEGMENT = "segment"


class TableExistsError(RuntimeError):
    """A strict create found the table already there."""


class TableMissingError(RuntimeError):
    """A read named a table that was never created."""


def is_missing_path(err: AnalysisException) -> bool:
    condition = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table (its folder or file exists)."""
    try:
        spark.read.schema("_probe INT").parquet(path)
        return True
    except AnalysisException as err:
        if is_missing_path(err):
            return False
        raise


def finished_segments(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the segments whose write has ended; None for a folder without segments."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith(f"{SEGMENT}=")]
    if not found:
        return None
    done = [p.getName() for p in found if files.exists(p.suffix("/_SUCCESS"))]
    return sorted(name.removeprefix(f"{SEGMENT}=") for name in done)


def _read_finished(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Rows of the finished segments: a stopped or running write shows none of its rows."""
    segments = finished_segments(spark, path)
    if segments == []:
        return spark.createDataFrame([], schema)
    paths = [path] if segments is None else [segment_path(path, name) for name in segments]
    return spark.read.schema(schema).parquet(*paths)


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """All rows of the table at ``path`` in ``spec``'s columns; a missing table is an error."""
    try:
        df = _read_finished(spark, spec.schema, path)
    except AnalysisException as err:
        if is_missing_path(err):
            raise TableMissingError(f"table {spec.name!r} does not exist at {path}") from err
        raise
    return df.select(*spec.columns)


PROVENANCE_FIELDS = [T.StructField("run_id", T.LongType()), T.StructField("seq", T.LongType())]


def read_table_with_provenance(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The table plus the ``run_id`` and ``seq`` each loaded row came from (null for other rows)."""
    schema = T.StructType(list(spec.schema.fields) + PROVENANCE_FIELDS)
    df = _read_finished(spark, schema, path)
    return df.select(*spec.columns, "run_id", "seq")


def segment_path(path: str, segment: str) -> str:
    return f"{path.rstrip('/')}/{SEGMENT}={segment}"


def new_segment_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select ``spec``'s columns by name in table order, cast to the declared types.

    A column the input lacks becomes null (its default, unless a load fills it).
    Matching by name avoids the silent value swap of a positional insert.
    """
    cols = []
    for field in spec.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *extra)


def append_segment(
    df: DataFrame, spec: TableSpec, path: str, segment: str | None = None, extra: tuple[str, ...] = ()
) -> str:
    """Write ``df`` as one new segment of the table; returns the segment folder.

    The segment folder must not exist yet, so a repeated call can never
    overwrite rows another writer committed.
    """
    name = segment or new_segment_name("append")
    target = segment_path(path, name)
    conform(df, spec, extra).write.mode("errorifexists").parquet(target)
    return target


def create_table(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    rows: DataFrame | None = None,
    if_not_exists: bool = True,
) -> bool:
    """Create the table at ``path`` (optionally with initial rows); True when created.

    With ``if_not_exists`` an existing table is kept exactly as it is, whatever
    schema this call declares.  Without it, an existing table is an error.
    """
    if table_exists(spark, path):
        if if_not_exists:
            return False
        raise TableExistsError(f"table {spec.name!r} already exists at {path}")
    initial = rows if rows is not None else spark.createDataFrame([], spec.schema)
    append_segment(initial, spec, path, segment=new_segment_name("create"))
    return True


def max_value(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table): one scalar aggregate."""
    row = df.agg(F.max(col).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0
