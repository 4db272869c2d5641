"""Token ids as Arrow files of equal-length sequences, open to random access.

Documents are encoded in the order of their ids and cut into sequences of one
length. A file holds record batches with these columns:

- ids: fixed-size list of unsigned integers, 16 bits wide if the vocabulary allows
- mask: fixed-size list of booleans, false where the last sequence is padded
- doc_ids, starts: documents that start in the sequence, and where

Fixed-size lists lie flat in the file, so a memory-mapped reader gets any
sequence as a view without copying. Each task writes one file under a name of
its own, at one go; a manifest names the files of the tasks that succeeded, so
retried and speculative tasks leave nothing that a reader would see.

Defined results: a null text counts as empty and still gets its end id. Strings of
added tokens in a text get the ids that the tokenizers library gives them. Rows of
equal id follow each other in the order of their text's hash. Null ids come first.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddlharvest.llm.chunk_ids import ChunkIds
from ddlharvest.llm.token_counts import byte_symbols
from ddlharvest.session import fresh_dir

BATCH = 64  # sequences of a record batch
ROWS = 128  # documents encoded at a time
# In byte-level tokenizers a single space between two other characters that are not white space always starts a new word.
CUT = re.compile(r" (?=\S)(?<=\S )")
# Texts without this are cut at every space.
WIDE = re.compile(r" (?:\s|(?<=\s ))")


def open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path in it."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", uri))


def _words(text: str) -> list[str]:
    """The chunks of a text for `ChunkIds`."""
    words = CUT.split(text) if WIDE.search(text) else text.split(" ")
    words[0] = f" {words[0]}"
    return words


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ChunkIds, Callable[[str], list[str]], int]:
    """Known chunks of a tokenizer file, how to cut a text into them, and the vocabulary's size."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    spec = json.loads(tokenizer.to_str())
    split, model, vocab = spec["pre_tokenizer"] or {}, spec["model"], tokenizer.get_vocab()
    by_word = (
        split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec["normalizer"]
        and model["type"] == "BPE" and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix") and vocab.keys() >= set(byte_symbols())
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    # A character of a byte-level token stands for one byte, those of added tokens for themselves.
    sizes = np.zeros(max(vocab.values()) + 1, np.int64)
    sizes[list(vocab.values())] = [len(token) for token in vocab]
    for token in spec["added_tokens"]:
        sizes[token["id"]] = len(token["content"].encode())
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return ChunkIds(encode, sizes), _words if by_word else lambda text: [f" {text}"], tokenizer.get_vocab_size()


class _Writer:
    """Cuts a run of documents into sequences and writes them to one file."""

    def __init__(self, folder: str, length: int, width: type):
        store, path = open_store(folder)
        self.name = f"{uuid.uuid4().hex}.arrow"
        self.length, self.width = length, width
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(width), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())),
        ])
        self.sink = store.open_output_stream(f"{path}/{self.name}")
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int]] = []  # documents not yet written, and where they start
        self.waiting = self.written = self.documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.waiting))
        self.documents += 1
        self.parts.append(ids.astype(self.width))
        self.waiting += len(ids)
        if self.waiting >= BATCH * self.length:
            self._write(self.waiting // self.length * self.length)

    def _write(self, count: int) -> None:
        """Write the first `count` waiting ids, padded to whole sequences."""
        ids = np.concatenate(self.parts)
        now, rest = ids[:count], ids[count:]
        sequences = -(-count // self.length)
        full = np.zeros(sequences * self.length, self.width)
        full[:count] = now
        own = [(d, at) for d, at in self.docs if at < count]
        at = np.array([a for _, a in own], np.int64)
        cuts = np.searchsorted(at, np.arange(sequences + 1) * self.length).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(full)) < count), self.length),
                lists(pa.array([d for d, _ in own], pa.int64())), lists(pa.array(at % self.length, pa.int32())),
            ],
            schema=self.schema,
        )
        for start in range(0, sequences, BATCH):
            self.file.write_batch(batch.slice(start, BATCH))
        self.written += count
        self.docs = [(d, a - count) for d, a in self.docs[len(own) :]]
        self.parts, self.waiting = [rest], len(rest)

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
        self.file.close()
        self.sink.close()


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write `docs` under `folder`; the manifest: part, file, documents, tokens.

    Files follow the ids: every id of one part is below those of the next.
    """
    spark = docs.sparkSession
    store, path = open_store(folder)
    store.create_dir(f"{path}/tokens", recursive=True)
    target = f"{folder}/tokens"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cut, vocabulary = _encoder(tokenizer_path)
        writer = None
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                writer = writer or _Writer(target, length, np.uint16 if max(vocabulary, end_id + 1) <= 1 << 16 else np.uint32)
                texts = known.join([cut(t or "") for t in part.column("text").to_pylist()])
                for doc_id, packed in zip(part.column("id").to_pylist(), texts, strict=True):
                    writer.add(doc_id, np.append(np.frombuffer(packed, "<u4"), np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [writer.name], "documents": [writer.documents], "tokens": [writer.written]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), F.xxhash64(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    ordered = rows.repartitionByRange(parts, "id", "key").sortWithinPartitions("id", "key")
    ordered.mapInArrow(run, "part int, file string, documents bigint, tokens bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenFile:
    """Random access to the sequences of one file; local files are memory-mapped."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        source = pa.memory_map(path) if isinstance(store, arrow_fs.LocalFileSystem) else store.open_input_file(path)
        self.reader = pa.ipc.open_file(source)

    def batches(self) -> Iterator[pa.RecordBatch]:
        for i in range(self.reader.num_record_batches):
            yield self.reader.get_batch(i)

    def sequence(self, batch: int, row: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view, nothing is copied) and mask of one sequence."""
        columns = self.reader.get_batch(batch)
        return columns.column("ids")[row].values.to_numpy(), columns.column("mask")[row].values


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """doc_id, start and ids of every document, read back from the files.

    `start` counts the ids of all documents before it; `ids` packs the
    document's ids as little-endian unsigned 32-bit integers.
    """
    source = f"{folder}/tokens"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset in zip(batch.column("file").to_pylist(), batch.column("offset").to_pylist(), strict=True):
                open_doc, parts = None, []
                for rows in TokenFile(f"{source}/{name}").batches():
                    docs, starts, packed = [], [], []
                    flat = rows.column("ids").flatten().to_numpy()[: pa.compute.sum(rows.column("mask").flatten()).as_py()]
                    size = rows.column("ids").type.list_size
                    at = [i * size + s for i, own in enumerate(rows.column("starts").to_pylist()) for s in own]
                    cuts = [0, *at, len(flat)]
                    for k, doc_id in enumerate([None, *rows.column("doc_ids").flatten().to_pylist()]):
                        if k:
                            if open_doc is not None:
                                docs.append(open_doc[0])
                                starts.append(offset)
                                packed.append(b"".join(parts))
                                offset += len(packed[-1]) // 4
                            open_doc, parts = (doc_id,), []
                        parts.append(flat[cuts[k] : cuts[k + 1]].astype("<u4").tobytes())
                    yield _documents(docs, starts, packed)
                if open_doc is not None:
                    yield _documents([open_doc[0]], [offset], [b"".join(parts)])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: numbering them in one place stays small.
    files = manifest.withColumn("offset", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    count = manifest.agg(F.max("part")).first()[0]
    return files.repartitionById((count or 0) + 1, F.col("part")).mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _documents(docs: list, starts: list, packed: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(packed, pa.binary())], names=["doc_id", "start", "ids"])


def encode_to_files(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Write the documents to files in the shared work folder and read them back."""
    folder = fresh_dir(docs.sparkSession, "token-files")
    return read_tokens(write_tokens(docs, tokenizer_path, folder, length, end_id), folder)
