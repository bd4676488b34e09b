"""Table specifications: schema plus the constraints a load enforces.

Plain Parquet tables keep no keys, identity columns or NOT NULL rules, so each
table carries its rules here and the load jobs check them before writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A typed table with a serial id and the rules its loads enforce.

    serial:      column numbered 1, 2, ... in arrival order, continuing across loads
    key:         an optional unique column besides the serial one (insert-if-absent key)
    required:    columns that may not be null (a null fails the whole run)
    max_length:  text columns limited to this many code points; a longer value whose
                 excess is only spaces (U+0020) is cut to the limit instead
    int32:       integer columns whose values must fit a 32-bit signed integer
    load_time:   columns that take the run's load time when the arrival leaves them null
    """

    name: str
    schema: T.StructType
    serial: str | None = "id"
    key: str | None = None
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    int32: tuple[str, ...] = ()
    load_time: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


USERS = TableSpec(
    name="users",
    schema=_schema(
        ("id", T.LongType()),
        ("full_name", T.StringType()),
        ("email", T.StringType()),
        ("age", T.IntegerType()),
        ("created_at", T.TimestampType()),
    ),
    key="email",
    required=("id", "full_name", "email", "created_at"),
    max_length={"full_name": 120, "email": 120},
    int32=("age",),
    load_time=("created_at",),
)

VISITS = TableSpec(
    name="visits",
    schema=_schema(
        ("id", T.LongType()),
        ("message", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    required=("id", "message", "created_at"),
    load_time=("created_at",),
)

CONTACTS = TableSpec(
    name="contacts",
    schema=_schema(("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType())),
    required=("id",),
)

NOTES = TableSpec(
    name="notes",
    schema=_schema(("id", T.LongType()), ("text", T.StringType())),
    required=("id",),
)

# Incoming batches: one row per arrival, `seq` is the arrival number (copies of a
# redelivered row share it), `run_id` the client run that delivered it.
SIGNUP_BATCH = _schema(
    ("run_id", T.LongType()),
    ("seq", T.LongType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("age", T.LongType()),
)

VISIT_BATCH = _schema(
    ("run_id", T.LongType()),
    ("seq", T.LongType()),
    ("message", T.StringType()),
    ("created_at", T.TimestampType()),
)

LOAD_RUNS = _schema(
    ("run_id", T.LongType()),
    ("target", T.StringType()),
    ("started_at", T.TimestampType()),
    ("host", T.StringType()),
    ("app_version", T.StringType()),
)

BATCH_SCHEMAS = {"users": SIGNUP_BATCH, "visits": VISIT_BATCH}
