"""Token counts of byte-level pair encodings, merged for many words at once in numpy.

Texts are split into words as the tokenizer file asks. The bytes of all words not
met before lie behind each other in one array, with the start of each word. In
every round each word merges its lowest-ranked pair, wherever the pair stands in
it, and words without a pair left drop out with their number of symbols. A word of
many symbols would need as many rounds, so long ones go through the ranks in
ascending order instead, touching only the places of the current rank.

Both orders give what merging one pair at a time gives, because a pair never ranks
below the merges that made its symbols; files that break this rule are refused.

Memory is bounded by the Arrow batch, the longest text, and a bounded number of
remembered words. Defined results: a null text counts as empty and has no tokens.
Added tokens of the file found in a text count as one token each, which is the
tokenizers library's default. Repeated rows and null ids keep a row each; other
columns are not looked at.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where byte-level encodings of this family start a new word.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.iinfo(np.int64).max
LONG = 256  # symbols from which a word is merged by rank instead of by round
REMEMBERED, REMEMBERED_LENGTH = 200_000, 32
PIECE = 200_000  # words that are held at a time
WHOLE = 1_000_000  # characters up to which all words of a text are found at once
ROWS = 1024  # documents counted at a time


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the files of byte-level encodings.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerger:
    """The merges of one tokenizer file, applied to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = (
            model["type"] == "BPE" and not spec["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not model.get("ignore_merges") and not model.get("end_of_word_suffix") and not model.get("continuing_subword_prefix")
        )
        added = spec["added_tokens"]
        if not plain or any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} is not a plain byte-level pair encoding")
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, self.merged = (np.array([vocab[name(p)] for p in pairs], np.int64) for name in (lambda p: p[0], lambda p: p[1], lambda p: p[0] + p[1]))
        made = np.full(max(vocab.values()) + 1, -1)
        made[self.merged[::-1]] = np.arange(len(pairs))[::-1]
        if (np.maximum(made[left], made[right]) >= np.arange(len(pairs))).any():
            raise ValueError(f"{path} ranks a pair below the merges that make its symbols")
        self.base = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.width = len(made)
        keys = left * self.width + right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.words = regex.compile(WORDS)
        self.added = regex.compile("|".join(map(regex.escape, sorted((t["content"] for t in added), key=len, reverse=True)))) if added else None
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, NO_PAIR where they do not merge."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def count_words(self, words: list[str]) -> list[int]:
        """The number of symbols each word ends with."""
        raw = [w.encode() for w in words]
        counts = np.zeros(len(raw), np.int64)
        short = [i for i, r in enumerate(raw) if len(r) < LONG]
        for i, r in enumerate(raw):
            if len(r) >= LONG:
                counts[i] = self._merge_by_rank(self.base[np.frombuffer(r, np.uint8)])
        if short:
            lengths = np.array([len(raw[i]) for i in short])
            counts[short] = self._merge_by_round(self.base[np.frombuffer(b"".join(raw[i] for i in short), np.uint8)], lengths)
        return counts.tolist()

    def _merge_by_round(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts, rows = lengths.copy(), np.arange(len(lengths))
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NO_PAIR)
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
        while len(rows):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            going = lowest != NO_PAIR
            if not going.all():
                counts[rows[~going]] = lengths[~going]
                inside = np.repeat(going, lengths)
                symbols, ranks = symbols[inside], ranks[inside]
                rows, lengths, lowest = rows[going], lengths[going], lowest[going]
                if not len(rows):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            at = at[_alternate(np.diff(at, prepend=-2) == 1)]
            owner = np.searchsorted(np.cumsum(lengths), at, side="right")
            symbols[at] = self.merged[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            lengths = lengths - np.bincount(owner, minlength=len(lengths))
            symbols, ranks, at = symbols[stay], ranks[stay], at - np.arange(len(at))
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = changed[at - 1] = True
            changed = np.flatnonzero(changed[:-1] & ~last)
            ranks[at[last[at]]] = NO_PAIR
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts

    def _merge_by_rank(self, symbols: np.ndarray) -> int:
        """One long word: places wait under the rank of their pair, lowest ranks first."""
        count = len(symbols)
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        symbols = np.append(symbols, -1)
        waiting: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def wait(at: np.ndarray) -> None:
            at = at[after[at] < len(after)]
            ranks = self.rank(symbols[at], symbols[after[at]])
            at, ranks = at[ranks != NO_PAIR], ranks[ranks != NO_PAIR]
            by_rank = np.argsort(ranks, kind="stable")
            values, starts = np.unique(ranks[by_rank], return_index=True)
            for value, places in zip(values.tolist(), np.split(at[by_rank], starts[1:]), strict=False):
                if value not in waiting:
                    waiting[value] = []
                    heapq.heappush(order, value)
                waiting[value].append(places)

        wait(np.arange(count))
        while order:
            rank = heapq.heappop(order)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[(symbols[at] >= 0) & (after[at] < len(after))]
            at = at[self.rank(symbols[at], symbols[after[at]]) == rank]
            if not len(at):
                continue
            at = at[_alternate(np.append(False, after[at[:-1]] == at[1:]))]
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = after[gone]
            inner = at[after[at] < len(after)]
            before[after[inner]] = inner
            count -= len(at)
            wait(np.unique(np.concatenate((at, before[at][before[at] >= 0]))))
        return count

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts, pending, held = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            parts = self.added.split(text) if self.added else [text]
            counts[i] += len(parts) - 1
            for part in parts:
                found = iter(self.words.findall(part)) if len(part) <= WHOLE else (m[0] for m in self.words.finditer(part))
                while words := list(islice(found, PIECE)):
                    pending.append((i, words))
                    held += len(words)
                    if held >= PIECE:
                        self._settle(pending, counts)
                        held = 0
        self._settle(pending, counts)
        return counts

    def _settle(self, pending: list[tuple[int, list[str]]], counts: list[int]) -> None:
        """Add the symbols of the pending words to their texts."""
        known = self.known
        new = list(set().union(*[words for _, words in pending]) - known.keys())
        own = dict(zip(new, self.count_words(new), strict=True))
        for i, words in pending:
            counts[i] += sum([known[w] if w in known else own[w] for w in words])
        pending.clear()
        if len(known) + len(own) > REMEMBERED:
            known.clear()
        known.update((w, n) for w, n in islice(own.items(), REMEMBERED) if len(w) <= REMEMBERED_LENGTH)


def _alternate(follows: np.ndarray) -> np.ndarray:
    """Of each run of places that follow each other, every second one from its first on."""
    place = np.arange(len(follows))
    return (place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0


@lru_cache(maxsize=2)
def merger_for(path: str) -> PairMerger:
    """The merges of a file, kept for later tasks of the process."""
    return PairMerger(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_for(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                counts = merger.count(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64())], schema=schema)

    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)
