"""Object definitions: asking the source, or answering from recorded replies.

The source answers a definition request with a set of rows. In the recorded
form (`source_replies`) an object's answer for pass `p` is the reply set with
the greatest `from_pass <= p`, matched on trimmed names ignoring case and the
kind code. The outcome of one request is `(ddl_output, error_message)`:

* no reply set: `''` and an "object not found" error;
* an error reply: `''` and its error text;
* a reply with no rows: `''` and no error (a success with empty text);
* otherwise the first row's text with every CR turned into LF, or `''` and an
  error when that cell is NULL. Later rows of a multi-row reply are ignored.

`answers` picks the deciding reply row per object with one aggregation that
carries the text, so the text-heavy replies are shuffled once, are reduced
map-side for multi-row or superseded replies, and are already partitioned by
the join key when `attach_definitions` joins the requests to them.

A live source is asked through `fetch_remote`: one read-only statement per
row, sent from `mapInPandas` with one connection per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.functions.joins import sized
from ddlharvest.functions.names import fold, kind_code, kind_label, normalize_newlines, show_statement

NOT_FOUND = "object not found: the source returned no definition"
NULL_TEXT = "definition cell is NULL"

_KEYS = ["_k_db", "_k_object", "_k_kind"]


def answers(replies: DataFrame, pass_number: int) -> DataFrame:
    """One row per requested key with the outcome of a request in that pass.

    Columns: the folded key `_k_db, _k_object, _k_kind`, the deciding
    `reply_id`, and `ddl_output`, `error_message`.
    """
    r = replies.filter(F.col("from_pass") <= F.lit(pass_number)).select(
        fold("database_name").alias("_k_db"),
        fold("object_name").alias("_k_object"),
        F.col("table_kind").alias("_k_kind"),
        "from_pass",
        "row_no",
        "reply_id",
        "reply_text",
        "error_text",
    )
    # Smallest struct wins: newest reply set, then an error row, then an empty
    # reply, then the first row; reply_id settles exact ties deterministically.
    category = (
        F.when(F.col("error_text").isNotNull(), F.lit(0))
        .when(F.col("row_no").isNull(), F.lit(1))
        .otherwise(F.lit(2))
    )
    deciding = F.struct(
        (-F.col("from_pass")).alias("neg_pass"),
        category.alias("category"),
        F.coalesce(F.col("row_no"), F.lit(0)).alias("row_no"),
        F.col("reply_id").alias("reply_id"),
        F.col("reply_text").alias("reply_text"),
        F.col("error_text").alias("error_text"),
    )
    win = r.groupBy(*_KEYS).agg(F.min(deciding).alias("w"))
    w = F.col("w")
    ddl = (
        F.when(w["category"] <= 1, F.lit(""))
        .when(w["reply_text"].isNull(), F.lit(""))
        .otherwise(normalize_newlines(w["reply_text"]))
    )
    err = (
        F.when(w["category"] == 0, w["error_text"])
        .when(w["category"] == 1, F.lit(None).cast("string"))
        .when(w["reply_text"].isNull(), F.lit(NULL_TEXT))
    )
    return win.select(
        *_KEYS,
        w["reply_id"].alias("reply_id"),
        ddl.alias("ddl_output"),
        err.alias("error_message"),
    )


def attach_definitions(candidates: DataFrame, replies: DataFrame, pass_number: int) -> DataFrame:
    """Every candidate row with `ddl_output` and `error_message` for that pass.

    Candidates keep their columns and multiplicity; an object without a reply
    set gets `''` and a not-found error.
    """
    keyed = candidates.withColumns(
        {"_k_db": fold("db"), "_k_object": fold("object"), "_k_kind": kind_code("object_type")}
    )
    ans = answers(replies, pass_number).select(*_KEYS, "ddl_output", "error_message", "reply_id")
    joined = keyed.join(ans, _KEYS, "left")
    found = F.col("reply_id").isNotNull()
    return joined.select(
        *candidates.columns,
        F.when(found, F.col("ddl_output")).otherwise(F.lit("")).alias("ddl_output"),
        F.when(found, F.col("error_message")).otherwise(F.lit(NOT_FOUND)).alias("error_message"),
    )


def replies_for(candidates: DataFrame, replies: DataFrame) -> DataFrame:
    """The replies about the candidates only.

    The candidates' keys are written first, so that their true size decides how
    the replies meet them; a few keys are broadcast and no other reply text moves.
    """
    wanted = sized(
        candidates.select(fold("db").alias("_k_db"), fold("object").alias("_k_object"), kind_code("object_type").alias("_k_kind")).distinct()
    )
    same = (fold("database_name") == wanted["_k_db"]) & (fold("object_name") == wanted["_k_object"])
    return replies.join(wanted, same & (F.col("table_kind") == wanted["_k_kind"]), "left_semi")


def flatten_fetch_result(replies: DataFrame, pass_number: int = 0) -> DataFrame:
    """Each object the source answers in that pass, with separate text and error.

    `db` and `object` are spelled as in the object's lowest `reply_id`.
    """
    spelled = (
        replies.filter(F.col("from_pass") <= F.lit(pass_number))
        .select(
            fold("database_name").alias("_k_db"),
            fold("object_name").alias("_k_object"),
            F.col("table_kind").alias("_k_kind"),
            F.struct("reply_id", F.col("database_name").alias("db"), F.col("object_name").alias("object")).alias("s"),
        )
        .groupBy(*_KEYS)
        .agg(F.min("s").alias("s"))
    )
    ans = answers(replies, pass_number).select(*_KEYS, "ddl_output", "error_message")
    return spelled.join(ans, _KEYS).select(
        F.col("s.db").alias("db"),
        F.col("s.object").alias("object"),
        kind_label("_k_kind").alias("object_type"),
        "ddl_output",
        "error_message",
    )


def multi_row_replies(replies: DataFrame, pass_number: int = 0) -> DataFrame:
    """Objects whose answer in that pass spans several rows.

    Only the first row of an answer becomes the definition, so these objects'
    extracted text may be cut short. Per object: the rows of the answer, the
    length of the first row and of all rows together (code points). Lengths
    are taken before anything is shuffled, so no definition text moves.
    """
    r = replies.filter(F.col("from_pass") <= F.lit(pass_number)).select(
        fold("database_name").alias("_k_db"),
        fold("object_name").alias("_k_object"),
        F.col("table_kind").alias("_k_kind"),
        "from_pass",
        "row_no",
        "reply_id",
        F.col("error_text").isNotNull().alias("_err"),
        F.coalesce(F.length("reply_text"), F.lit(0)).cast("bigint").alias("_len"),
        F.struct("reply_id", F.col("database_name").alias("db"), F.col("object_name").alias("object")).alias("_s"),
    )
    newest = r.groupBy(*_KEYS).agg(F.max("from_pass").alias("from_pass"), F.min("_s").alias("_s"))
    answer = r.drop("_s").join(newest, [*_KEYS, "from_pass"])
    per = answer.groupBy(*_KEYS).agg(
        F.count("row_no").alias("rows"),
        F.bool_or("_err").alias("_err"),
        F.min_by("_len", F.struct(F.col("row_no").isNull(), "row_no", "reply_id")).alias("first_chars"),
        F.sum("_len").alias("total_chars"),
        F.first("_s").alias("_s"),
    )
    return per.filter((F.col("rows") >= 2) & ~F.col("_err")).select(
        F.col("_s.db").alias("db"),
        F.col("_s.object").alias("object"),
        kind_label("_k_kind").alias("object_type"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("first_chars").cast("bigint").alias("first_chars"),
        F.col("total_chars").cast("bigint").alias("total_chars"),
    )


def normalize_ddl_newlines(replies: DataFrame) -> DataFrame:
    """Reply cells with every CR turned into LF."""
    return replies.filter(F.col("reply_text").isNotNull()).select(
        "reply_id", normalize_newlines("reply_text").alias("ddl")
    )


def build_show_statement(candidates: DataFrame, keywords: dict[str, str] | None = None) -> DataFrame:
    """The statement that asks the source for each object's definition."""
    return candidates.select(
        "db", "object", "object_type", show_statement("db", "object", "object_type", keywords).alias("statement")
    )


# ---------------------------------------------------------------------------
# Live source
# ---------------------------------------------------------------------------

def _first_cell(rows: list[Any]) -> tuple[str, str | None]:
    if not rows:
        return "", None
    first = rows[0]
    # Drivers have row types of their own; all give the first cell by position.
    cell = first if first is None or isinstance(first, (str, bytes)) else first[0]
    if cell is None:
        return "", NULL_TEXT
    return str(cell).replace("\r", "\n"), None


def fetch_partition(batches: Iterator[pd.DataFrame], connect: Callable[[], Any]) -> Iterator[pd.DataFrame]:
    """Send each row's statement on one connection at a time.

    The connection serves the partition until a statement fails, which may mean
    that it has dropped; the next row then gets a new one. So a dropped
    connection costs one row, and a refused one fails only the row that asked
    for it. Connections are always closed.
    """
    conn = None

    def hang_up() -> None:
        nonlocal conn
        if conn is not None:
            try:
                conn.close()
            except Exception:
                pass
        conn = None

    try:
        for pdf in batches:
            texts: list[str] = []
            errors: list[str | None] = []
            for statement in pdf["statement"]:
                if conn is None:
                    try:
                        conn = connect()
                    except Exception as exc:
                        texts.append("")
                        errors.append(f"connection failed: {exc}")
                        continue
                cursor, failed = None, False
                try:
                    cursor = conn.cursor()
                    cursor.execute(statement)
                    text, error = _first_cell(cursor.fetchall())
                except Exception as exc:
                    text, error, failed = "", str(exc), True
                finally:
                    if cursor is not None:
                        try:
                            cursor.close()
                        except Exception:
                            pass
                if failed:
                    hang_up()
                texts.append(text)
                errors.append(error)
            out = pdf.drop(columns=["statement"])
            out["ddl_output"] = texts
            out["error_message"] = errors
            yield out
    finally:
        hang_up()


def fetch_remote(
    candidates: DataFrame,
    connect: Callable[[], Any],
    partitions: int | None = None,
    keywords: dict[str, str] | None = None,
) -> DataFrame:
    """Fetch each candidate's definition from a live source.

    `connect` is a picklable factory of a DB-API connection, called once per
    partition, so `partitions` caps the number of concurrent connections. With
    `partitions` each connection asks for neighbouring names in order, which a source
    that keeps its definitions by name answers from what it has just read. The
    result must be written once (e.g. appended to the history) and read from
    there: every action on this DataFrame would ask the source again.
    """
    import sys

    from ddlharvest.session import pickle_by_value

    pickle_by_value(sys.modules[__name__])
    requests = candidates.withColumn("statement", show_statement("db", "object", "object_type", keywords))
    if partitions:
        names = [fold("db"), fold("object")]
        requests = requests.repartitionByRange(partitions, *names).sortWithinPartitions(*names)
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in candidates.schema.fields]
        + ["ddl_output string", "error_message string"]
    )
    return requests.mapInPandas(lambda it: fetch_partition(it, connect), out_schema)

