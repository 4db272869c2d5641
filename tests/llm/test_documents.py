"""Operators on documents against plain-Python versions, on made-up and stored rows."""

import hashlib
import itertools
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ddlharvest.llm import chunk_ids, exact_copies, near_copies, piece_codec, queries, repetition_rules, rule_ensemble, shard_packing, source_mix, token_files, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["made up", "stored"])
def docs(request, spark, odd_docs):
    if request.param == "made up":
        return odd_docs
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")


def texts_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_shards_keep_equal_texts_together_and_are_even(docs):
    rows = shard_packing.pack_documents(docs, shards=4).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts_of(docs))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    shards, groups, loads = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        shards[r.shard].append(r.slot)
        groups[r.text_crc32, r["size"]].add(r.shard)
        loads[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert all(len(s) == 1 for s in groups.values())
    largest = max(Counter(h for _, n, h in expected.elements() for _ in range(n)).values())
    assert max(loads.values()) <= max(largest, 1.1 * sum(loads.values()) / 4)


def test_best_fit_matches_a_plain_search():
    sizes = [int(s) for s in np.random.default_rng(1).integers(1, 60, 400)]
    bins, placed = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = [(free, b) for b, free in enumerate(bins) if free >= sizes[i]]
        if not room:
            bins.append(100)
            room = [(100, len(bins) - 1)]
        placed[i] = min(room)[1]
        bins[placed[i]] -= sizes[i]
    assert shard_packing.best_fit(sizes, 100) == placed


def test_capacity_bounds_every_shard(odd_docs):
    rows = shard_packing.pack_documents(odd_docs, capacity=40_000).collect()
    loads = Counter()
    for r in rows:
        loads[r.shard] += r["size"]
    assert max(loads.values()) <= 40_000


def test_repetition_counts(docs):
    got = Counter()
    for r in repetition_rules.repetition_report(docs).collect():
        got[r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed] += 1
        assert not (r.kept and r.base_failed)
    expected = Counter()
    for i, text in texts_of(docs):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed] += 1
    assert got == expected


def test_repetition_share_counts_characters_of_later_copies():
    passage = " ".join(f"w{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(40))
    found = repetition_rules.measure(f"{passage} {filler} {passage}", repetition_rules.Limits())
    assert dict(found["dup_ngram_share"])[5] == pytest.approx(len(passage.replace(" ", "")) / found["word_chars"])


def test_keep_varied_drops_only_repetitive_or_short_texts(odd_docs):
    kept = repetition_rules.keep_varied(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [6, 7, 8, 10]


@pytest.mark.parametrize("bucket_bytes", [3000, 32 << 20])  # with and without overflow pages
def test_exact_copies(docs, bucket_bytes):
    groups = defaultdict(list)
    for i, t in texts_of(docs):
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    rows = exact_copies.mark_copies(docs, bucket_bytes=bucket_bytes).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(
        (i, keep[t], len(ids), digest(t)) for t, ids in groups.items() for i in ids
    )
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(map(digest, groups))
    kept = exact_copies.keep_one_copy(docs, bucket_bytes=bucket_bytes)
    assert kept.schema == docs.schema
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((keep[t], t) for t in groups)


def test_directory_splits_only_overfull_buckets():
    slots = exact_copies.build_directory({0: 50, 1: 50, 4: 500, 6: 10}, 3, 100)
    cells = {prefix: (cell, pages) for prefix, cell, pages in slots}
    assert cells[0] == cells[3] and cells[4][1] == 5 and cells[5] != cells[4] and cells[6] == cells[7]
    assert len({c + p for c, n in set(cells.values()) for p in range(n)}) == sum(n for _, n in set(cells.values()))


def components(texts, length, percent):
    sets = []
    for _, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]
        sets.append(set(grams) or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    least = {x: min((i for (i, _), y in zip(texts, label) if x == y and i is not None), default=None) for x in label}
    return Counter((i, len(s), least[x]) for (i, _), s, x in zip(texts, sets, label))


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies(docs, length):
    rows = near_copies.near_copies(docs, length=length).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == components(texts_of(docs), length, 80)


def test_trees_keep_the_recall_down_to_the_last_level():
    missed = (1 - 0.8**near_copies.DEPTH) ** near_copies.trees_for(0.999, 0.8)
    assert missed <= 0.001


def test_large_groups_of_near_copies_are_compared_in_parts(spark, monkeypatch):
    # A chain of texts, each like its neighbours only, and a crowd of copies with one word changed.
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[4 * k : 4 * k + 60]) for k in range(60)]
    crowd = [" ".join([*(f"c{i}" for i in range(80)), f"own{k}"]) for k in range(150)]
    docs = spark.createDataFrame(list(enumerate(chain + crowd)), "doc_id long, text string")
    for name, value in (("TASK_MEMBERS", 20), ("ASKERS", 5), ("SMALL_NODE", 10)):
        monkeypatch.setattr(near_copies, name, value)
    rows = near_copies.near_copies(docs, length=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == components(texts_of(docs), 2, 80)


def test_drop_near_copies_leaves_one_document_of_each_component(odd_docs):
    kept = near_copies.drop_near_copies(odd_docs)
    assert kept.schema == odd_docs.schema
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(i for i, _ in found if i) == [1, 3, 3, 4, 5, 6, 9, 11, 12, 13]
    assert [t for i, t in found if i is None] == ["only here"]


def test_spark_chooses_how_texts_meet_the_marks_of_copies(spark, odd_docs):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = near_copies.drop_near_copies(odd_docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_mix_follows_weights_and_hands_shortages_to_siblings(spark):
    text = "a b c d e f g h i j"
    sizes = {("x", "p"): 400, ("x", "q"): 10, ("y", "r"): 300, ("y", "s"): 300}
    rows = [(k, text, a, b) for k, (a, b) in enumerate(key for key, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, b string")
    weights = [{"x": 1, "y": 1}, {"p": 1, "q": 1, "r": 3, "s": 1}]
    mixed = source_mix.mix_sources(docs, [docs["a"], docs["b"]], weights, budget_share=0.4, max_epochs=2)
    taken = {tuple(r.levels): r.t for r in mixed.groupBy("levels").agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("t")).collect()}
    # 4,040 tokens: half for each of x and y. q can give 200 in two epochs; p takes the rest of x.
    assert taken == {("x", "p"): 1820, ("x", "q"): 200, ("y", "r"): 1510, ("y", "s"): 500}


def test_languages_enter_the_mix_at_their_target_weights(spark, scratch_dir):
    # Equal supply for each language, and a fifth one that has no target weight.
    langs = ["en", "de", "fr", "es", "it"]
    rows = [(k, "a b c d e f g h i j", langs[k % 5], "src1") for k in range(5000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    plan = queries.source_mix_plan(spark, scratch_dir)
    taken = {r.lang: r.n for r in plan.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    given = queries.MIX_WEIGHTS[1]
    weights = {lang: given.get(lang, sum(given[x] for x in langs[:4]) / 4) for lang in langs}
    for lang in langs:
        assert taken[lang] == pytest.approx(5000 * weights[lang] / sum(weights.values()), abs=1)
    mixed = corpus_pipeline.source_mix(spark, spark.read.parquet(f"{scratch_dir}/documents.parquet"), scratch_dir)
    assert {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()} == taken


def test_mix_prefix_is_the_longest_that_fits(docs, monkeypatch):
    monkeypatch.setattr(source_mix, "SLICE_ROWS", 3)
    mixed = source_mix.mix_sources(docs, queries.source_levels(docs), budget_share=0.5)
    rows = mixed.select("levels", "n_tokens", "copies", "row.doc_id", "row.text").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts_of(docs))
    assert sum(r.copies * r.n_tokens for r in rows) <= 0.5 * sum(r.n_tokens for r in rows) + 1e-6
    assert all(0 <= r.copies <= 2 and r.n_tokens == len(WORD.findall(r.text or "")) for r in rows)
    assert source_mix.take_mix(mixed).count() == sum(r.copies for r in rows)


def test_token_files_round_trip(docs):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(token_files.encode_to_files(docs, path, length=64).collect(), key=lambda r: r.start)
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts_of(docs)), key=lambda i: (i is not None, i))
    encode = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((i, encode(t)) for i, t in texts_of(docs))


def test_sequences_are_views_of_equal_length(odd_docs, scratch_dir):
    manifest = token_files.write_tokens(odd_docs, queries.tokenizer_file("byte_bpe_50k.json"), scratch_dir, length=32)
    total = 0
    for row in manifest.collect():
        file, tokens = token_files.TokenFile(f"{scratch_dir}/tokens/{row.file}"), 0
        for b, batch in enumerate(file.batches()):
            for i in range(len(batch)):
                ids, mask = file.sequence(b, i)
                assert len(ids) == len(mask) == 32 and not ids.flags.owndata
                tokens += sum(mask.to_pylist())
        assert tokens == row.tokens
        total += row.documents
    assert total == odd_docs.count()


def test_words_encoded_alone_give_the_ids_of_the_whole_text():
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    draw = np.random.default_rng(2)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "1", "ß", "漢", "\xa0", "!", "<|endoftext|>", "\U0001f642", " ", "\x85"]
    texts = ["".join(draw.choice(parts, draw.integers(14))) for _ in range(2000)]
    texts += ["a <|endoftext|> b", "end.<|endoftext|>Next <|endoftext|>"]
    known, cut, _ = token_files._encoder(path)
    for text, packed in zip(texts, known.join([cut(t) for t in texts]), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_many_at_a_time_and_frequent_ones_once(monkeypatch):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr(chunk_ids, "MAX_ENTRIES", 1200)
    monkeypatch.setattr(chunk_ids, "KEPT_ENTRIES", 600)
    known, cut, _ = token_files._encoder.__wrapped__(path)
    encode, asked = known._encode, []
    known._encode = lambda texts: asked.extend(texts) or encode(texts)
    often = " ".join(f"often{i}" for i in range(500))
    for text in [often, *(f"{often} " + " ".join(f"né{i}" for i in range(start, start + 500)) for start in range(0, 3000, 500))]:
        assert np.frombuffer(known.join([cut(text)])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(asked) < 30 and sum(t.count("often") for t in asked) == 500


def test_pieces_equal_the_library_and_tile_the_text(docs):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_codec.encode_documents(docs, path).collect()
    expected = Counter()
    for i, t in texts_of(docs):
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        expected[i, np.array(ids, "<u4").tobytes(), library.decode(ids)] += 1
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in rows) == expected
    for r in rows:
        ends = np.frombuffer(r.ends, "<u4")
        assert len(ends) == len(r.ids) // 4 and ends[0] == 0 and (np.diff(ends.astype(int)) >= 0).all()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
def test_character_map_rewrites_and_aligns_like_the_library(rule, trim):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, escape_whitespaces=True, add_dummy_prefix=True, remove_extra_whitespaces=trim)
    spec = library.serialized_normalizer_spec
    codec = piece_codec.PieceCodec.__new__(piece_codec.PieceCodec)
    codec.map = piece_codec.CharacterMap(piece_codec.message_fields(spec() if callable(spec) else spec)[piece_codec.CHARSMAP][-1])
    codec.dummy_prefix, codec.trim_spaces, codec.escape, codec.fixed = True, trim, True, None
    draw = np.random.default_rng(4)
    parts = ["a", "B", " ", "  ", "é", "é", "ﬁ", "　", "Å", "漢", "\U0001f642", "\n", "½"]
    for text in ["".join(draw.choice(parts, draw.integers(12))) for _ in range(500)]:
        normalized, source = codec.normalize(text)
        expected, offsets = library.normalize(text, with_offsets=True)
        assert normalized == expected
        bytes_before = np.cumsum([0, *(len(c.encode()) for c in text)])
        starts = np.cumsum([0, *(len(c.encode()) for c in normalized)])[:-1]
        assert [int(source[s]) for s in starts] == [int(bytes_before[o]) for o in offsets[: len(starts)]]


def test_quality_rules_learn_what_labels_mark(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scores = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.score for r in scores if r.quality == 1], [r.score for r in scores if r.quality == 0]
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95
    assert np.mean([r.predicted == r.quality for r in scores]) > 0.9


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(rule_ensemble, "MAX_LABELLED", 100)
    texts = ["Plain words. They end.", "# # 1 2 3 # #"]
    docs = spark.createDataFrame([(k, texts[k % 2]) for k in range(2000)], "doc_id long, text string")
    measured = rule_ensemble.measure_documents(docs)
    model = rule_ensemble.fit_rules(measured.withColumn("label", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0)))
    scores = {r.doc_id: r.score for r in rule_ensemble.score_documents(measured, model).where("doc_id < 2").collect()}
    assert scores[0] > 0.5 > scores[1]


def test_scores_are_defined_for_every_row(odd_docs):
    measured = rule_ensemble.measure_documents(odd_docs)
    labelled = measured.withColumn("label", F.when(F.col("doc_id") == 9, 0).when(F.col("doc_id") < 9, 1))
    rows = rule_ensemble.score_documents(measured, rule_ensemble.fit_rules(labelled)).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_empty_tables_give_no_rows(no_docs):
    pieces, tokens = queries.tokenizer_file("piece_bpe_32k.model"), queries.tokenizer_file("byte_bpe_50k.json")
    measured = rule_ensemble.measure_documents(no_docs)
    model = rule_ensemble.fit_rules(measured.withColumn("label", F.lit(1)))
    mixed = source_mix.mix_sources(no_docs, queries.source_levels(no_docs))
    for result in (
        shard_packing.pack_documents(no_docs, shards=4), repetition_rules.repetition_report(no_docs), repetition_rules.keep_varied(no_docs),
        exact_copies.mark_copies(no_docs), exact_copies.keep_one_copy(no_docs), near_copies.near_copies(no_docs), near_copies.drop_near_copies(no_docs),
        mixed, source_mix.take_mix(mixed), token_files.encode_to_files(no_docs, tokens), rule_ensemble.score_documents(measured, model),
        piece_codec.encode_documents(no_docs, pieces),
    ):
        assert result.count() == 0


def test_word_hashes_do_not_depend_on_place_or_neighbours(monkeypatch):
    monkeypatch.setattr(words, "SLICE", 50)
    long = "ab" * words.PART
    texts = ["a b", long + "c", long + "d", long, "b", "é" * 40, "x" * words.PART, "x" * (words.PART + 1)]
    hashes = {}
    for text in (" ".join(texts), "\n\n".join(reversed(texts)), *texts):
        raw = np.frombuffer(text.encode(), np.uint8)
        starts, ends = words.find_words(raw)
        found = text.split()
        assert words.count_characters(raw, starts, ends).tolist() == [len(w) for w in found]
        for word, value in zip(found, words.hash_words(raw, starts, ends).tolist(), strict=True):
            assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(hashes)


def test_memory_stays_near_a_long_text():
    for text in ("x" * 20_000_000, "some words " * 1_800_000):
        tracemalloc.start()
        repetition_rules.measure(text, repetition_rules.Limits())
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 15 * len(text)


def test_verdict_follows_the_limits(docs):
    limits = repetition_rules.Limits()
    rows = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols): r for r in repetition_rules.repetition_report(docs).collect()}
    for i, text in texts_of(docs):
        found = WORD.findall(text or "")
        total, symbols = sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or ""))
        row = rows[i, len(found), total, symbols]
        shares = {}
        for k in limits.repeated_ngrams:
            seen, inside = set(), set()
            for at in range(len(found) - k + 1):
                gram = tuple(found[at : at + k])
                inside |= set(range(at, at + k)) if gram in seen else set()
                seen.add(gram)
            shares[k] = sum(len(found[w]) for w in inside) / total if total else 0
        lines, again = set(), 0
        for line in (text or "").split("\n"):
            again += sum(map(len, WORD.findall(line))) if line in lines else 0
            lines.add(line)
        assert dict(row.dup_ngram_share) == pytest.approx(shares)
        assert row.dup_line_share == pytest.approx(again / total if total else 0)
        fine = again <= limits.repeated_lines * total and symbols <= limits.symbols_per_word * len(found)
        assert row.kept == (not row.base_failed and fine and all(shares[k] <= most for k, most in limits.repeated_ngrams.items()))
