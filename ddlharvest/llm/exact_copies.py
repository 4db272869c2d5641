"""Exact duplicates by an extendible-hash index on shared files.

Every text has a 64-bit key. A directory maps key prefixes to buckets: while a
bucket holds more bytes than it may, it splits by one more bit of the key, and
the directory doubles when it has no bit left to tell the halves apart. Each
bucket, a key range, belongs to one owner task. It reads its rows in key order,
keeps a chain of the distinct texts of the current key and compares bytes along
it, so texts whose keys collide stay apart. The index lies in Parquet files
under the shared work folder.

A bucket that one text keeps overfull cannot be split by its key. It gets
overflow pages instead, dealt out by document id, each with its own task. Owners
see every text's rows by falling id, so they know which row stays and how many
there are; only what pages say of one text is put together afterwards. An owner
holds the texts and ids of one key at a time, never a bucket.

Defined results: a null text counts as empty. Of equal texts the row with the
largest id stays; a null id loses to any other; of rows equal in id and text
exactly one stays. Only the id and text columns are interpreted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ddlharvest.llm.text_parts import text_parts
from ddlharvest.session import fresh_dir

BUCKET_BYTES = 32 << 20
COUNTED_BITS = 30  # the finest prefix that is counted, enough for petabytes of text
ROW_BYTES = 64  # what a row weighs besides its text


def build_directory(weights: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int, int]]:
    """Slots (prefix, first cell, pages) of a directory over `bits`-bit prefixes.

    `weights` has the bytes under each prefix. Buckets split until they fit or
    have no bit left; one that still does not fit gets overflow pages. Slots of
    one bucket share its cells.
    """
    slots: list[tuple[int, int]] = [(0, 0)]  # per slot: its bucket's first prefix and depth
    sums = [0]
    for prefix in range(1 << bits):
        sums.append(sums[-1] + weights.get(prefix, 0))
    size = lambda start, depth: sums[start + (1 << (bits - depth))] - sums[start]
    depth = 0
    while True:
        split = {b for b in slots if size(*b) > capacity and b[1] < bits}
        if not split:
            break
        if any(b[1] == depth for b in split):
            slots = [b for b in slots for _ in range(2)]
            depth += 1
        width = bits - depth
        for i, (start, own) in enumerate(slots):
            if (start, own) in split:
                half = 1 << (bits - own - 1)
                slots[i] = (start + half if (i << width) >= start + half else start, own + 1)
    out, cells, first = [], 0, {}
    for i, bucket in enumerate(slots):
        if bucket not in first:
            pages = max(1, -(-size(*bucket) // capacity))
            first[bucket] = (cells, pages)
            cells += pages
        for prefix in range(i << (bits - depth), (i + 1) << (bits - depth)):
            out.append((prefix, *first[bucket]))
    return out


class _Text:
    """What an owner knows of one text: digest, largest id, last id seen and rows so far."""

    __slots__ = ("digest", "keep", "last", "rows")

    def __init__(self, text: str, keep: int | None):
        self.digest, self.keep, self.last, self.rows = hashlib.sha256(text.encode()).hexdigest(), keep, keep, 0


def _own(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, list[_Text], list[bool], list[bool], int | None]]:
    """Walk one owner's rows in key order, chaining the distinct texts of each key.

    Gives each batch with the text of every row, whether the row is the first of
    its cell with this text, and the first with this text and id; last, where in
    the batch its last key begins, None if that was before.
    """
    key: tuple | None = None
    chain: dict[str, _Text] = {}
    for batch in batches:
        found, firsts, leads, begins = [], [], [], None
        columns = [batch.column(c).to_pylist() for c in ("cell", "key", "id")]
        for at, (cell, k, i, text) in enumerate(zip(*columns, batch.column("row").field(text_col), strict=True)):
            if (cell, k) != key:
                key, chain, begins = (cell, k), {}, at
            text = text.as_py() or ""
            entry = chain.get(text)
            firsts.append(entry is None)
            leads.append(entry is None or entry.last != i)
            if entry is None:
                entry = chain[text] = _Text(text, i)
            entry.last = i
            entry.rows += 1
            found.append(entry)
        yield batch, found, firsts, leads, begins


def _owned(docs: DataFrame, id_col: str, text_col: str, columns: list[str], bucket_bytes: int, folder: str) -> DataFrame:
    """Rows of `docs`, one partition per directory cell, in key order and by falling id."""
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    key = F.xxhash64(text)
    prefix = F.shiftrightunsigned(key, 64 - COUNTED_BITS)
    size = F.octet_length(text) + F.lit(ROW_BYTES)
    docs.groupBy(prefix.alias("prefix")).agg(F.sum(size).alias("bytes")).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    total = weights.agg(F.sum("bytes")).first()[0] or 0
    # Some eight counters for each bucket, and never more than the counted prefixes.
    bits = min(COUNTED_BITS, max(3, (8 * total // bucket_bytes).bit_length()))
    capacity = max(bucket_bytes, 4 * total >> bits)
    counted = weights.groupBy(F.shiftright("prefix", COUNTED_BITS - bits).alias("p")).agg(F.sum("bytes")).collect()
    slots = build_directory({int(p): int(n) for p, n in counted}, bits, capacity)
    directory = spark.createDataFrame(slots, "slot bigint, cell int, pages int")
    owners = max(cell + pages for _, cell, pages in slots)
    return (
        docs.select(
            F.struct(*[docs[c] for c in columns]).alias("row"),
            docs[id_col].cast("bigint").alias("id"),
            key.alias("key"),
            F.shiftrightunsigned(key, 64 - bits).alias("slot"),
        )
        .join(F.broadcast(directory), "slot")
        .select(
            (F.col("cell") + F.pmod(F.xxhash64("id"), F.col("pages"))).cast("int").alias("cell"),
            "key", "id", "row", (F.col("pages") > 1).alias("paged"),
        )
        .repartitionById(owners, F.col("cell"))
        .sortWithinPartitions("cell", "key", F.desc_nulls_last("id"))
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "copies-index")
    ddl = "doc_id bigint, keep_id bigint, group_size bigint, text_sha256 string, first boolean, lead boolean, cell int, paged boolean"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def answered(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*((i, t.keep, t.rows, t.digest, first, lead, cell, paged) for i, t, first, lead, cell, paged in rows), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # rows of the key at hand, whose texts may have more
        for batch, found, firsts, leads, begins in _own(batches, text_col):
            ids, cells, paged = (batch.column(c).to_pylist() for c in ("id", "cell", "paged"))
            rows = list(zip(ids, found, firsts, leads, cells, paged, strict=True))
            if begins is not None and (done := waiting + rows[:begins]):
                yield answered(done)
                waiting = []
            waiting += rows[begins or 0 :]
        if waiting:
            yield answered(waiting)

    _owned(docs, id_col, text_col, [text_col], bucket_bytes, folder).mapInArrow(entries, ddl).write.parquet(f"{folder}/entries")
    index = spark.read.parquet(f"{folder}/entries")
    columns = ["doc_id", "keep_id", "group_size", (F.col("lead") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256"]
    # Each page has one first row for a text; what they add up to goes back to every page by itself.
    pages = index.where("paged and first").select("cell", "text_sha256", "keep_id", "group_size")
    whole = pages.groupBy("text_sha256").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    agreed = pages.select("cell", "text_sha256").join(whole, "text_sha256")
    paged = index.where("paged").drop("keep_id", "group_size").join(agreed, ["cell", "text_sha256"])
    return index.where("not paged").select(columns).unionByName(paged.select(columns))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents that stay, with all their columns unchanged.

    The first row of a text in its cell is the only one there that can stay; in
    a bucket without overflow pages it does. Pages agree on the largest id.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "copies-index")
    out = StructType.fromDDL("id bigint, text_sha256 string, paged boolean").add("row", docs.select(F.struct("*").alias("r")).schema["r"].dataType)
    schema = to_arrow_schema(out)

    def firsts_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, firsts, _, _ in _own(batches, text_col):
            columns = [batch.column("id"), pa.array([t.digest for t in found], pa.string()), batch.column("paged"), batch.column("row").cast(schema.field("row").type)]
            rows, staying = pa.RecordBatch.from_arrays(columns, schema=schema), pa.array(firsts, pa.bool_())
            for part in text_parts(pc.binary_length(batch.column("row").field(text_col)).to_pylist()):
                yield rows.slice(*part).filter(staying.slice(*part))

    _owned(docs, id_col, text_col, docs.columns, bucket_bytes, folder).mapInArrow(firsts_only, out).write.parquet(f"{folder}/entries")
    index = spark.read.parquet(f"{folder}/entries")
    paged = index.where("paged")
    best = paged.groupBy("text_sha256").agg(F.max("id").alias("best"))
    agreed = paged.join(best, "text_sha256").where(F.col("id").eqNullSafe(F.col("best")))
    return index.where("not paged").select("row.*").unionByName(agreed.select("row.*"))
