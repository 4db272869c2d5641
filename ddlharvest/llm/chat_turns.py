"""Chat records of any known layout, formatted with one template and a loss mask.

A record's layout is recognised by a fingerprint: the hash of its sorted nested
field paths. Each known fingerprint selects a declarative mapping that turns the
record into canonical turns (role, text). This works for typed columns, where the
schema has the paths, and for JSON records, where every row may have a layout of
its own. Everything is built-in expressions.

The template marks a turn as `<|start|>role<|text|>text<|end|>`. Control strings
inside roles and texts, its own and those common elsewhere, get a backslash after
their first character, and one more if they had any; so escaping can be undone
exactly, and no text can open or close a turn.

Defined results: a null role or text counts as empty. Turns of rows are ordered by
their turn number (nulls first), then role and text; repeated rows are repeated
turns. A record of unknown layout, or one whose messages lack a field that others have,
has null turns and a null format. Fields that no layout reads are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# What may follow the first character of a control string: </s> <s> <|name|> [INST] [/INST].
CONTROL = r"(?=/?s>|\||/?INST\])"
TURNS = "array<struct<role:string,text:string>>"

# Field paths of each layout and the SQL expression that gives its turns.
LAYOUTS: dict[str, tuple[tuple[str, ...], str]] = {
    "messages": (("messages[].content", "messages[].role"), "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    "shared": (
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    "instruction": (
        ("input", "instruction", "output"),
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))",
    ),
    "completion": (("completion", "prompt"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))"),
    "response": (("prompt", "response"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))"),
}
# Types with which the fields of JSON records are read.
JSON_FIELDS = (
    "messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>, "
    "instruction string, input string, output string, prompt string, completion string, response string"
)


def field_paths(kind: DataType, name: str = "") -> list[str]:
    """Dotted paths of the leaf fields of a type; `[]` marks an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{name}[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{name}.{f.name}" if name else f.name)]
    return [name]


def json_paths(record: Column) -> Column:
    """The sorted field paths of a JSON record that some layout reads, down to fields of objects in arrays.

    A field of an array's objects counts only if all of them have it, so a record
    whose later messages look different has another layout than its first one.
    """

    def below(key: Column) -> Column:
        value = F.call_function("get_json_object", record, F.concat(F.lit("$['"), key, F.lit("']")))
        fields = F.transform(F.from_json(value, "array<map<string,string>>"), lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>")))
        shared = F.aggregate(fields, F.array_distinct(F.flatten(fields)), F.array_intersect)
        return F.when(F.size(fields) > 0, F.transform(shared, lambda k: F.concat(key, F.lit("[]."), k))).otherwise(F.array(key))

    known = F.array(*[F.lit(p) for p in sorted({p for paths, _ in LAYOUTS.values() for p in paths})])
    return F.array_sort(F.array_intersect(F.flatten(F.transform(F.json_object_keys(record), below)), known))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _known(paths: tuple[str, ...]) -> Column:
    return fingerprint(F.array(*[F.lit(p) for p in sorted(paths)]).cast("array<string>"))


def turns_from_json(records: DataFrame, record_col: str) -> DataFrame:
    """`records` as `record` (the row whole) and its `turns`, by the layout of each row."""
    rows = records.select(F.struct(*[records[c] for c in records.columns]).alias("record"), records[record_col].alias("json"))
    rows = rows.select("record", fingerprint(json_paths(F.col("json"))).alias("layout"), F.from_json("json", JSON_FIELDS).alias("fields")).select("record", "layout", "fields.*")
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.values():
        turns = F.when(F.col("layout") == _known(paths), F.expr(mapping)).otherwise(turns)
    return rows.select("record", turns.alias("turns"))


def turns_from_columns(records: DataFrame, id_col: str) -> DataFrame:
    """`id_col` and `turns` of typed records; the schema without the id column has the layout."""
    paths = tuple(field_paths(records.drop(id_col).schema))
    mapping = F.lit(None).cast("string")
    for own, turns in LAYOUTS.values():
        mapping = F.when(_known(paths) == _known(own), F.lit(turns)).otherwise(mapping)
    chosen = records.sparkSession.range(1).select(mapping).first()[0]
    if chosen is None:
        raise ValueError(f"no mapping for the layout {sorted(paths)}")
    return records.select(id_col, F.expr(chosen).cast(TURNS).alias("turns"))


def gather_messages(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows by turn as one record per conversation, with its `messages` in order."""
    turn = F.struct(rows[turn_col].alias("turn"), F.coalesce(rows[role_col], F.lit("")).alias("role"), F.coalesce(rows[text_col], F.lit("")).alias("content"))
    grouped = rows.groupBy(rows[id_col].alias(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("sorted"))
    return grouped.select(id_col, F.transform("sorted", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_turns(chats: DataFrame, learn: str = "assistant") -> DataFrame:
    """`formatted`, and `mask`: per turn, how many characters to skip and then to learn.

    Skipped characters are counted from the start of the turn; what follows the
    learnt ones belongs to no loss. Only the texts of the role `learn` are learnt.
    """
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    rows = chats.withColumn("safe", safe)
    parts = F.transform("safe", lambda t: F.concat(F.lit(START), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    head = len(START) + len(TEXT)
    mask = F.transform(
        "safe",
        lambda t: F.struct(
            (F.length(t["role"]) + F.lit(head)).alias("skip"), F.when(t["role"] == learn, F.length(t["text"])).otherwise(0).alias("learn")
        ),
    )
    return rows.withColumn("formatted", F.array_join(parts, "")).withColumn("mask", mask).drop("safe")


def read_turns(chats: DataFrame) -> DataFrame:
    """`read_turns` (role, text) and `learnt` (the text under the loss mask), from `formatted` and `mask`."""
    # Texts hold no unescaped marker, so every START begins a turn.
    pieces = F.slice(F.split("formatted", F.lit(r"<\|start\|>")), F.lit(2), F.size("mask"))
    rows = chats.withColumn("pieces", pieces)

    def turn(piece: Column) -> Column:
        text = F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)
        return F.struct(unescape(F.substring_index(piece, TEXT, 1)).alias("role"), unescape(text).alias("text"))

    learnt = F.zip_with("pieces", "mask", lambda p, m: unescape(F.substring(p, m["skip"] - F.lit(len(START) - 1), m["learn"])))
    return rows.withColumn("read_turns", F.transform("pieces", turn)).withColumn("learnt", F.array_join(learnt, "")).drop("pieces")
