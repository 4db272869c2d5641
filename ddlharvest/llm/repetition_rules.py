"""Quality rules on repetition: how much of a text sits inside repeated passages.

For every text, n-gram windows of several lengths are hashed in numpy and the
share of characters lying in windows that occur more than once is measured;
so is the share lying in repeated lines. Each length has its own limit. Texts
are read whole, inside one map over the input: nothing is shuffled, and the
memory of a task is bounded by its Arrow batch and its longest text.

Defined results: a null or empty text has no words, all its counts are 0 and it
fails the base rules. Other columns of the input never matter, so nulls or
clashing names there are harmless. Every input row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ddlharvest.llm.text_parts import text_parts
from ddlharvest.llm.words import count_characters, find_words, hash_words, rolled

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """Shares of a text's word characters; a text above any of them is rejected."""

    min_words: int = 50
    max_repeat_words: float = 0.5  # words inside repeated 3-word windows
    repeated_ngrams: dict[int, float] = field(default_factory=lambda: {5: 0.30, 6: 0.28, 8: 0.24, 10: 0.20})
    repeated_lines: float = 0.30
    symbols_per_word: float = 0.10


SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, dup_line_share double, dup_ngram_share map<int,double>, "
    "base_failed boolean, kept boolean"
)


def _covered(windows: np.ndarray, length: int, n_words: int, later_only: bool) -> np.ndarray | None:
    """Mask of the words inside windows that occur more than once; None if none do."""
    ranked = np.sort(windows)
    repeated = ranked[1:][ranked[1:] == ranked[:-1]]
    del ranked
    if not len(repeated):
        return None
    repeated = repeated[np.append(True, repeated[1:] != repeated[:-1])]
    place = np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)
    marked = repeated[place] == windows
    if later_only:
        # Walking backwards, the first occurrence is the last one written.
        first = np.empty(len(repeated), np.int64)
        found = np.flatnonzero(marked)[::-1]
        first[place[found]] = found
        marked[first] = False
    covered = np.zeros(n_words, bool)
    for k in range(length):
        covered[k : k + len(marked)] |= marked
    return covered


def measure(text: str | None, limits: Limits) -> dict:
    """Counts, shares and verdict of one text.

    The 3-word count includes a window's first occurrence; the shares compared
    with the limits count only what repeats something earlier, so that text
    quoted once more weighs as the copy alone.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    starts, ends = find_words(raw)
    n = len(starts)
    symbols = sum(data.count(c) for c in SYMBOLS)
    if not n:
        return {
            "n_words": 0, "word_chars": 0, "n_symbols": symbols, "n_dup_lines": 0, "n_repeat_words": 0,
            "dup_line_share": 0.0, "dup_ngram_share": [(k, 0.0) for k in limits.repeated_ngrams],
            "base_failed": True, "kept": False,
        }
    hashes = hash_words(raw, starts, ends)
    chars = count_characters(raw, starts, ends)
    del starts, ends
    total = int(chars.sum())

    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in data.split(b"\n"):
        if not line or line.isspace():
            continue
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "surrogatepass"))
        seen.add(line)

    triples = _covered(rolled(hashes, 3), 3, n, later_only=False) if n > 3 else None
    repeat_words = 0 if triples is None else int(triples.sum())
    shares = []
    for length in limits.repeated_ngrams:
        # Without a repeated 3-word window there is no longer one either.
        mask = None if triples is None or n <= length else _covered(rolled(hashes, length), length, n, later_only=True)
        shares.append((length, 0.0 if mask is None else float(chars[mask].sum()) / total))
    base_failed = n < limits.min_words or repeat_words > limits.max_repeat_words * n
    line_share = dup_line_chars / total
    kept = (
        not base_failed
        and line_share <= limits.repeated_lines
        and symbols <= limits.symbols_per_word * n
        and all(share <= limits.repeated_ngrams[k] for k, share in shares)
    )
    return {
        "n_words": n, "word_chars": total, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "dup_line_share": line_share, "dup_ngram_share": shares,
        "base_failed": base_failed, "kept": kept,
    }


def repetition_report(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts, repeated shares and whether it is kept."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            rows = [{"doc_id": i, **measure(t.as_py(), limits)} for i, t in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(docs[id_col].cast("bigint"), docs[text_col]).mapInArrow(run, SCHEMA)


def keep_varied(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns unchanged."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(pc.binary_length(batch.column(at)).to_pylist()):
                own = batch.slice(*part)
                yield own.filter(pa.array([measure(t.as_py(), limits)["kept"] for t in own.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
