"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its distinct word shingles. In each of several
independent trees it descends by minwise tokens: at every level the shingle that
hashes lowest under that level's function chooses the branch, so two documents
part with the chance that their sets differ. A node is left as soon as few
documents are in it, and its documents are compared exhaustively by sketches;
a node that stays large down to the last level holds documents so alike that
all of them become candidates together. The number of trees follows from the
recall asked for.

Candidates decide only what is compared. Every link is confirmed on full
shingle sets, by exact counts, and within a candidate group all pairs that could
still join two components are compared. Documents with equal sets form one
class and travel once. A group too large for one task is dealt out over several:
some members ask all others first, and afterwards every member outside the
largest component so far asks all others, in blocks. So no link is lost to
a cap, and no task holds a group of unbounded size.

Defined results: texts without a word link with nothing and stay; with fewer
words than a shingle the whole word sequence is the one shingle. Documents with
a null id can link others but are never named as a component's smallest id
unless all its ids are null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.functions.joins import sized
from ddlharvest.llm.components import connected_components
from ddlharvest.llm.text_parts import text_parts
from ddlharvest.llm.words import find_words, hash_words, mixed, rolled
from ddlharvest.session import fresh_dir

DEPTH = 5  # levels of a tree
SMALL_NODE = 48  # documents that are compared exhaustively
SKETCH = 64  # bytes of a sketch
TASK_MEMBERS = 400  # members of a candidate group that one task compares
ASKERS = 100  # members of a larger group that ask first, about


def trees_for(recall: float, similarity: float, depth: int = DEPTH) -> int:
    """Trees after which a pair at the threshold has met `depth` levels deep with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased."""
    data = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    raw = np.frombuffer(b"\n".join(data), np.uint8)
    starts, ends = find_words(raw)
    words = hash_words(raw, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)]))
    windows = mixed(rolled(words, length))
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        n = b - a
        sets.append(np.unique(windows[a : b - length + 1]) if n >= length else mixed(rolled(words[a:b], n) + np.uint64(n)) if n else words[:0])
    return sets


def _class_keys(sets: list[np.ndarray]) -> list[bytes | None]:
    """16 bytes that stand for a whole set, None for an empty one."""
    out = []
    for s in sets:
        sums = np.array([s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64) + np.uint64(len(s))], ">u8")
        out.append(sums.tobytes() if len(s) else None)
    return out


def _paths_and_sketches(sets: list[np.ndarray], trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Node ids (documents x trees * DEPTH) and sketches (documents x SKETCH) of non-empty sets."""
    tokens = np.concatenate(sets)
    lengths = np.array([len(s) for s in sets])
    first = np.cumsum(lengths) - lengths
    factors = np.random.default_rng(5).integers(0, 2**64, trees * DEPTH, np.uint64) | np.uint64(1)
    nodes = np.empty((len(sets), trees * DEPTH), np.uint64)
    for k, factor in enumerate(factors):
        above = nodes[:, k - 1] if k % DEPTH else np.full(len(sets), k, np.uint64)
        nodes[:, k] = mixed(np.minimum.reduceat(tokens * factor, first) + mixed(above + np.uint64(k)))
    # Each set's tokens are sorted, so the first one in a bin is that bin's smallest.
    cell = np.repeat(np.arange(len(sets)), lengths) * SKETCH + (tokens >> np.uint64(58)).astype(np.int64)
    at = np.flatnonzero(np.diff(cell, prepend=-1))
    sketches = np.zeros(len(sets) * SKETCH, np.uint8)
    sketches[cell[at]] = 1 + tokens[at] % np.uint64(255)
    return nodes, sketches.reshape(-1, SKETCH)


def _sketch_documents(docs: DataFrame, length: int, trees: int) -> DataFrame:
    """id, text_key, n_shingles, class, nodes, sketch of every document."""
    schema = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.binary()), ("nodes", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(pc.binary_length(batch.column("text")).to_pylist()):
                own = batch.slice(*part)
                sets = shingle_sets(own.column("text").to_pylist(), length)
                keys, full = _class_keys(sets), [s for s in sets if len(s)]
                nodes, sketches = _paths_and_sketches(full, trees) if full else (np.zeros((0, 1)), np.zeros((0, 1)))
                rows = iter(zip(nodes.view(np.int64), sketches, strict=True))
                found = [next(rows) if k else (None, None) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), own.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([n for n, _ in found], pa.list_(pa.int64())), pa.array([None if s is None else s.tobytes() for _, s in found], pa.binary())],
                    schema=schema,
                )

    return docs.mapInArrow(run, "id bigint, text_key bigint, n_shingles bigint, class binary, nodes array<bigint>, sketch binary")


class _Groups:
    """Disjoint sets over 0..n-1, labelled by their smallest member."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = sorted((self.find(a), self.find(b)))
        self.up[b] = a
        return a != b


def _compare_nodes(threshold: float):
    """Candidate links inside small nodes: of the alike pairs of a node, as many as connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch] if rest is None else [rest, batch])
                batch = table.combine_chunks().to_batches()[0] if len(table) else batch
            else:
                batch = rest
            if batch is None or not len(batch):
                continue
            node = batch.column("node").to_numpy()
            # The last node may go on in the next batch.
            cut = len(node) if batch is rest else int(np.searchsorted(node, node[-1]))
            rest = batch.slice(cut)
            if not cut:
                continue
            node, classes = node[:cut], batch.column("class").slice(0, cut).to_pylist()
            sketch = np.frombuffer(b"".join(batch.column("sketch").slice(0, cut).to_pylist()), np.uint8).reshape(-1, SKETCH)
            groups, links = _Groups(cut), []
            for step in range(1, cut):
                i = np.flatnonzero(node[step:] == node[:-step])
                if not len(i):
                    break
                for part in np.array_split(i, len(i) // 50_000 + 1):
                    a, b = sketch[part], sketch[part + step]
                    alike = ((a == b) & (a > 0)).sum(1) >= threshold * ((a | b) > 0).sum(1)
                    links += [(x, x + step) for x in part[alike].tolist() if groups.join(x, x + step)]
            yield pa.RecordBatch.from_pydict({"a": pa.array([classes[x] for x, _ in links], pa.binary()), "b": pa.array([classes[y] for _, y in links], pa.binary())})

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _candidates(spark, reps: DataFrame, trees: int, similarity: float, folder: str) -> DataFrame:
    """Links (a, b) between classes that may be similar, connecting all of them.

    A last node stands for a whole path, so classes on equal paths are counted
    together first and the tree is walked over distinct paths only.
    """

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    names = [f"node{level}" for level in range(DEPTH)]
    steps = [F.get("nodes", F.col("tree") * DEPTH + level).alias(name) for level, name in enumerate(names)]
    paths = reps.select("class", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "nodes").select("class", *steps)
    met = written(paths.groupBy(names[0]).agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "met")
    paths = written(paths.join(met, names[0]), "paths")
    # Most nodes are small at the first level, and their members are known at once.
    members = paths.where(F.col("size") <= SMALL_NODE).select(F.col(names[0]).alias("node"), "class")
    paths = paths.where(F.col("size") > SMALL_NODE).drop("size")
    left = written(paths.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("least")), "distinct-paths")
    chosen = []  # for each other path the first node on it that is small, or else its last one
    for name in names[1:]:
        if left.isEmpty():
            break
        sizes = left.groupBy(name).agg(F.sum("n").alias("size")).where("size > 1")
        left = written(left.join(sizes, name), f"sized-{name}")
        chosen.append(left.where(F.col("size") <= SMALL_NODE).select(names[-1], F.col(name).alias("node"), F.lit(None).cast("binary").alias("least")))
        left = left.where(F.col("size") > SMALL_NODE).drop("size")
    chosen.append(left.select(names[-1], F.col(names[-1]).alias("node"), "least"))
    placed = paths.select("class", names[-1]).join(written(reduce(DataFrame.unionByName, chosen), "chosen"), names[-1])
    members = members.unionByName(placed.where("least is null").select("node", "class"))
    # Four standard deviations of the sketch's estimate below the threshold.
    lenient = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SKETCH)
    found = (
        members.join(reps.select("class", "sketch"), "class")
        .select("node", "class", "sketch")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare_nodes(lenient), "a binary, b binary")
    )
    return found.unionByName(placed.where("least is not null").select(F.col("class").alias("a"), F.col("least").alias("b")))


def _link_members(length: int, percent: int):
    """Links among the members of one cell, confirmed on full shingle sets.

    Members that ask are compared with all members of other components; the
    links kept connect whatever is linked at all.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("asks", ascending=False).drop_duplicates("class").reset_index(drop=True)
        texts = rows["text"].tolist()
        sets = [s for start, n in text_parts(map(len, texts)) for s in shingle_sets(texts[start : start + n], length)]
        sizes = np.array([len(s) for s in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        label, links = np.arange(len(sets)), []
        for i in np.flatnonzero(rows["asks"].to_numpy(bool)):
            other = label != label[i]
            if not other.any():
                break
            among = other[owner]
            asked = tokens[among]
            place = np.minimum(np.searchsorted(sets[i], asked), sizes[i] - 1)
            common = np.bincount(owner[among][sets[i][place] == asked], minlength=len(sets))
            for j in np.flatnonzero(other & (100 * common >= percent * (sizes + sizes[i] - common))):
                if label[j] != label[i]:
                    links.append((i, j))
                    label[label == label[j]] = label[i]
        named = rows["class"]
        return pd.DataFrame({"a": [named[a] for a, _ in links], "b": [named[b] for _, b in links]}, columns=["a", "b"])

    return run


def _confirmed(spark, docs: DataFrame, reps: DataFrame, groups: DataFrame, length: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) that hold on full sets and connect every component."""
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    active = reps.join(groups.withColumnRenamed("node", "class"), "class").join(sizes, "root").select("root", "size", "class", F.col("id").alias("rep"), "text_key")
    active.write.parquet(f"{folder}/active")
    active = spark.read.parquet(f"{folder}/active")
    docs = docs.join(sized(active.select("text_key")), "text_key", "left_semi")
    texts = docs.join(active, docs["id"].eqNullSafe(active["rep"]) & (docs["text_key"] == active["text_key"])).select("root", "size", "class", "text")
    texts.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    parts = F.ceil(F.col("size") / F.lit(TASK_MEMBERS)).cast("int")
    own = F.pmod(F.xxhash64("class"), parts).cast("int")
    ddl = "a binary, b binary"

    def ask(among: DataFrame, asking: DataFrame, block) -> DataFrame:
        """Compare the rows of `asking` with all of `among`, in cells of bounded size."""
        everywhere = asking.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("asks", F.lit(True))
        cells = among.withColumn("part", own).withColumn("asks", F.lit(False)).withColumn("block", block)
        columns = ["root", "part", "block", "class", "text", "asks"]
        return cells.select(columns).unionByName(everywhere.select(columns)).repartition("root", "part", "block").groupBy("root", "part", "block").applyInPandas(_link_members(length, percent), ddl)

    small, large = members.where(F.col("size") <= TASK_MEMBERS), members.where(F.col("size") > TASK_MEMBERS)
    whole = small.select("root", F.lit(0).alias("part"), F.lit(0).alias("block"), "class", "text", F.lit(True).alias("asks"))
    first = whole.groupBy("root").applyInPandas(_link_members(length, percent), ddl)
    if large.isEmpty():
        return first
    chosen = large.where(F.pmod(F.xxhash64("class", F.lit(1)), F.col("size")) < ASKERS).withColumn("block", F.lit(0))
    ask(large, chosen, F.lit(0)).write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    joined = large.select("root", "size", "class", "text").join(connected_components(asked).select(F.col("node").alias("class"), F.col("root").alias("label")), "class", "left")
    joined = joined.withColumn("label", F.coalesce("label", "class"))
    largest = joined.groupBy("root", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("root").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    # Two components can only be joined by a link with an end outside the largest.
    outside = joined.join(largest, "root").where("label <> largest").drop("label", "largest")
    counts = outside.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / F.lit(ASKERS)).cast("int").alias("blocks"))
    outside = outside.join(counts, "root").withColumn("block", F.pmod(F.xxhash64("class", F.lit(2)), F.col("blocks")).cast("int")).drop("blocks")
    against = large.join(counts, "root")
    rest = ask(against, outside, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return first.unionByName(asked).unionByName(rest)


def near_copies(docs: DataFrame, length: int = 5, percent: int = 80, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id, kept.

    Documents link when 100 * intersection >= percent * union of their sets.
    component_id is the smallest id reachable over links; its document is kept.
    text_key is xxhash64 of the text, to find the row of a repeated id again.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-copies")
    similarity = percent / 100
    trees = trees_for(recall, similarity)
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("text_key"))
    _sketch_documents(docs, length, trees).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = sketches.where("class is not null").groupBy("class").agg(F.min("id").alias("least"), F.min(F.struct("id", "text_key", "nodes", "sketch")).alias("r"))
    classes.select("class", "least", "r.*").write.parquet(f"{folder}/classes")
    reps = spark.read.parquet(f"{folder}/classes")
    _candidates(spark, reps, trees, similarity, folder).distinct().write.parquet(f"{folder}/candidates")
    groups = connected_components(spark.read.parquet(f"{folder}/candidates"))
    _confirmed(spark, docs, reps, groups, length, percent, folder).write.parquet(f"{folder}/links")
    roots = connected_components(spark.read.parquet(f"{folder}/links"))
    # Only classes with links need a component of several classes.
    linked = reps.select("class", "least").join(roots, F.col("class") == F.col("node"))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = reps.select("class", F.col("least").alias("own")).join(linked.join(least, "root").select("class", "component_id"), "class", "left")
    named = named.select("class", F.coalesce("component_id", "own").alias("component_id"))
    out = sketches.select("id", "text_key", "n_shingles", "class").join(named, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias("doc_id"), "text_key", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, length: int = 5, percent: int = 80, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with all its columns unchanged."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-copies-dropped")
    found = near_copies(docs, length, percent, recall, id_col, text_col)
    found.groupBy("doc_id", "text_key").agg(F.every("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1").write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked").withColumnRenamed("text_key", "marked_key")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("marked_key"))
    out = rows.join(sized(marked.select("doc_id", "marked_key")), same, "left_anti").select("row.*")
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return out
    # Of rows equal in id and text one stays.
    once = rows.join(sized(repeated.select("doc_id", "marked_key")), same, "left_semi").dropDuplicates(["id", "key"])
    return out.unionByName(once.select("row.*"))
