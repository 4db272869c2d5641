"""Declared schemas of every table the engine reads or writes, and the kind map.

Nothing is inferred: catalog snapshots, replies, object lists and the history
are always read with these schemas, so an empty or partly written input still
has the right columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One-letter catalog kind codes the extraction fetches, with their type labels.
# The label doubles as the keyword of the SHOW statement sent to the source.
KIND_LABELS: dict[str, str] = {
    "T": "table",
    "V": "view",
    "M": "macro",
    "P": "procedure",
    "F": "udf",
}
LABEL_KINDS: dict[str, str] = {label: code for code, label in KIND_LABELS.items()}
OBJECT_TYPES: tuple[str, ...] = tuple(KIND_LABELS.values())

# Process names the migration history knows, in stage order.
EXTRACTION = "ddl_extraction"
TRANSPILE = "ddl_transpile"
APPLY = "ddl_apply"
PROCESSES: tuple[str, ...] = (EXTRACTION, TRANSPILE, APPLY)

SUCCESS = "Success"
FAILURE = "Failure"

# Pass numbers: 0 is a full run, 1.. are retries, -1 is a selective run.
FULL_PASS = 0
SELECTIVE_PASS = -1

SOURCE_DATABASES = T.StructType(
    [
        T.StructField("database_name", T.StringType()),
        T.StructField("db_kind", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("perm_space", T.LongType()),
        T.StructField("comment_string", T.StringType()),
    ]
)

SOURCE_OBJECTS = T.StructType(
    [
        T.StructField("database_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_kind", T.StringType()),
        T.StructField("tvm_id", T.LongType()),
        T.StructField("creator_name", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("last_alter_time", T.TimestampType()),
        T.StructField("last_access_time", T.TimestampType()),
        T.StructField("access_count", T.LongType()),
        T.StructField("comment_string", T.StringType()),
    ]
)

SOURCE_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("table_kind", T.StringType()),
        T.StructField("from_pass", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("reply_text", T.StringType()),
        T.StructField("error_text", T.StringType()),
    ]
)

OBJECT_LIST_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("object", T.StringType()),
        T.StructField("object_type", T.StringType()),
    ]
)

# The CSV form of an include or exclude list: header `object,object_type`.
OBJECT_LIST_CSV = T.StructType(
    [
        T.StructField("object", T.StringType()),
        T.StructField("object_type", T.StringType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("ddl_output", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("pass_number", T.IntegerType()),
        T.StructField("process", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("result", T.StringType()),
    ]
)
HISTORY_COLUMNS: list[str] = HISTORY.fieldNames()

SOURCE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("table_kind", T.StringType()),
        T.StructField("pass_number", T.IntegerType()),
        T.StructField("request_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
    ]
)

IDENTITY: list[str] = ["db", "object", "object_type"]

OBJECT_SET = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("object_type", T.StringType()),
    ]
)

STATUS = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_pass", T.IntegerType()),
        T.StructField("last_time", T.TimestampType()),
        T.StructField("last_success_time", T.TimestampType()),
    ]
)
