"""Corpus operators on small made-up documents, against brute force or exact round trips."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bit_sliced_search,
    jaccard_join,
    language_id,
    licence_scan,
    personal_data,
    quality_divergence,
    quality_neighbours,
    sequence_packing,
    source_mix,
    token_files,
    tokens,
)
from ledgerflow.llm.storage import stored

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, block int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Random words in two invented languages, with near copies and odd rows; none of it is real text."""
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(200)] for lang, letters in {"aa": "abcdefgh", "zz": "stuvwxyz"}.items()}
    rows = []
    for i in range(40):
        lang = "aa" if i % 3 else "zz"
        text = rng.choices(words[lang], k=rng.randint(20, 160))
        rows.append((" ".join(text), lang))
        if i % 4 == 0:
            rows += [(" ".join([*text[:-1], "changed"]), lang), (" ".join(text), lang)]
    rows += [(None, "aa"), ("", None), (" \t\n", "zz"), ("12 34", None), ("one", "aa"), ("long " * 30_000, "aa")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, lang, f"s{i % 3}" if i % 7 else None, 0, 5, "x", None) for i, (text, lang) in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)  # the last row is a repeated one


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(docs, empty):
    rows = language_id.identify_languages(docs, language_id.learn_profiles(docs)).collect()
    wanted = {r["doc_id"]: r for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        text = wanted[r["doc_id"]]["text"]
        if not text or not any(map(str.isalpha, text)):
            assert (r["lang_pred"], r["score"]) == ("und", 0.0)
        elif len(text) > 50 and "long" not in text:
            assert r["lang_pred"] == wanted[r["doc_id"]]["lang"]
    assert language_id.identify_languages(empty, language_id.learn_profiles(empty)).count() == 0


def test_counting_ngrams_takes_little_memory():
    """Eight million made-up letters in one batch."""
    batch = pa.RecordBatch.from_pydict({"text": ["abcd efg " * 220] * 4000, "lang": ["aa"] * 4000})
    tracemalloc.start()
    counted = sum(part["n"].to_numpy().sum() for part in language_id.count_ngrams([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 4000 * len(language_id.ngram_codes("abcd efg " * 220))
    assert peak < 150e6


def test_texts_in_an_unlearned_script_are_dropped(spark, docs):
    """Made-up rows: one Russian and one Chinese sentence, and one in a learned language."""
    rows = [(1, "Это предложение написано по-русски.", None), (2, "这是一个中文句子。", "zh"), (3, "abc bad head cab", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.keep_recognised(table, language_id.learn_profiles(docs)).collect()
    assert [(r["doc_id"], r["lang"]) for r in kept] == [(3, "aa")]


def test_quality_counts(docs, empty):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in quality_divergence.judge_quality(docs).collect():
        words = WORD.findall(texts[r["doc_id"]])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        lines = [line for line in texts[r["doc_id"]].split("\n") if WORD.search(line)]
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", texts[r["doc_id"]])), len(lines) - len(set(lines)))
    assert quality_divergence.judge_quality(empty).count() == 0


def test_short_word_lists_are_not_kept(spark):
    """Made-up texts: sentences with common words, and lists of the same length without any."""
    rng = random.Random(5)
    nouns = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(400)]
    prose = [" ".join(f"the {a} of {b} is in a {c}" for a, b, c in zip(*[iter(rng.sample(nouns, 3 * k))] * 3, strict=True)) for k in (7, 15, 25, 60)]
    lists = [" ".join(rng.sample(nouns, n)) for n in (60, 130, 250)]
    rows = [(i, text, "en") for i, text in enumerate(prose * 3)] + [(100 + i, text, None) for i, text in enumerate(lists)]
    judged = quality_divergence.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    # Sentences repeat no window of three words, so only the distances decide.
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(12))


def made_up_prose(rng, frame, letters, n):
    """Sentences of one made-up language: fixed short words around random long ones."""
    return " ".join(frame.format(*("".join(rng.choices(letters, k=7)) for _ in range(3))) for _ in range(n))


def test_verdict_equals_distances_worked_out_by_hand(spark):
    """A language that is new to the corpus changes no verdict on the others; all texts are made up."""
    rng = random.Random(9)
    frames = {"en": ("the {} of {} is in a {}", "bcdfghklm"), "ru": ("{} и в {} не на {} с", "бвгджзклм")}
    rows = [(i, made_up_prose(rng, *frames["en"], 10 + i), "en") for i in range(30)]
    rows += [(50 + i, " ".join("".join(rng.choices("bcdfghklm", k=7)) for _ in range(60 + 9 * i)) + " #*" * i, None) for i in range(12)]
    russian = [(90, made_up_prose(rng, *frames["ru"], 40), "ru")]

    def judged(own):
        table = spark.createDataFrame(own, "doc_id long, text string, lang string")
        return {r["doc_id"]: r for r in quality_divergence.judge_quality(table).collect()}

    alone, beside = judged(rows), judged(rows + russian)
    assert {i for i, r in alone.items() if r["kept"]} == set(range(30))
    assert {i for i, r in beside.items() if r["kept"]} == {*range(30), 90}

    # Only one language: its words are the frame's, and everything else counts as one more word.
    common = "the of is in a".split()

    def shares(texts):
        words = " ".join(texts).split()
        counts = np.array([words.count(w) for w in common])
        return np.append(counts, len(words) - counts.sum()) / len(words)

    reference = shares([text for _, text, _ in rows[:30]])
    for doc_id, text, _ in rows:
        p = shares([text])
        middle = (p + reference) / 2
        parts = [x * np.log2(x / m) for q in (p, reference) for x, m in zip(q, middle, strict=True) if x > 0]
        assert alone[doc_id]["common_distance"] == pytest.approx(np.sqrt(max(sum(parts) / 2, 0)), abs=1e-6)


def test_neighbours_tell_shouting_from_prose(spark, docs, empty):
    loud = docs.where("length(text) between 60 and 9000").selectExpr("doc_id + 1000 as doc_id", "upper(text) as text")
    both = docs.where("length(text) between 60 and 9000").select("doc_id", "text").unionByName(loud)
    labels = both.selectExpr("doc_id", "int(doc_id < 1000) as quality")
    model = quality_neighbours.fit_neighbours(both.where("doc_id % 2 = 0"), labels)
    scored = quality_neighbours.score_quality(both.where("doc_id % 2 = 1"), model).collect()
    assert scored and all(r["predicted"] == (r["doc_id"] < 1000) for r in scored)
    assert quality_neighbours.score_quality(docs, quality_neighbours.fit_neighbours(empty, labels)).count() == docs.count()


def test_mix(docs, empty):
    rows = source_mix.mix_amounts(docs, block_words=4).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    mixed = source_mix.mix_documents(docs, block_words=4)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert source_mix.mix_amounts(empty).count() == source_mix.mix_documents(empty).count() == 0
    targets = source_mix.source_targets({"a": 10, "b": 1000, None: 500})
    assert [(s.name, s.target) for s in targets] == [("a", 30.0), ("b", pytest.approx(1480 * 2 / 3)), (None, pytest.approx(1480 / 3))]


def test_mix_keeps_a_source_of_less_than_a_slot_a_shard(spark):
    sources = source_mix.source_targets({"large": 1_999_252, "small": 200}, weights=(1.0, 1.0))
    slots = source_mix._slots(spark, sources, block_words=4, shard_slots=1024)
    used = {r["source_number"]: r["n"] for r in slots.groupBy("source_number").agg({"times": "sum"}).withColumnRenamed("sum(times)", "n").collect()}
    assert used[0] == pytest.approx(sources[0].target / 4, rel=0.01)
    assert used[1] == pytest.approx(sources[1].target / 4, rel=0.1)


def test_blocks_are_permuted_whatever_the_size(spark):
    """All indexes of small ranges once each, and some of a source of 10**12 words."""
    for size in (1, 2, 7, 999, 1000):
        index = source_mix.permuted(F.col("id"), F.lit(size), F.lit(source_mix.stride_for(size)), F.lit("x"))
        at = [r["at"] for r in spark.range(size).select(index.alias("at")).collect()]
        assert sorted(at) == list(range(size)) and (size < 100 or sum(abs(a - b) < 9 for a, b in zip(at, at[1:], strict=False)) < size // 20)
    size = 10**12 // source_mix.BLOCK_WORDS
    index = source_mix.permuted(F.col("id"), F.lit(size), F.lit(source_mix.stride_for(size)), F.lit("x"))
    at = [r["at"] for r in spark.range(size - 1000, size).select(index.alias("at")).collect()]
    assert len(set(at)) == 1000 and 0 <= min(at) < size // 8 and size * 7 // 8 < max(at) < size


def test_drawn_blocks_are_never_broadcast(spark):
    """The blocks of 5 billion words would not fit, though Spark takes their table for a small one."""
    sources = source_mix.source_targets({"a": 4_000_000_000, "b": 1_000_000_000})
    drawn = source_mix._slots(spark, sources, 32, 1 << 22).hint("merge")
    pieces = spark.range(10).selectExpr("int(id) as source_number", "id as block")
    plan = pieces.join(drawn, ["source_number", "block"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, "w " * (20 + i), f"s{i % 2}", i, str(i)) for i in range(20)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string, _ int, `a.b` string")
    mixed = source_mix.mix_documents(odd, block_words=4)
    assert mixed.columns == odd.columns
    assert all((r["_"], r["a.b"]) == (r["doc_id"], str(r["doc_id"])) for r in mixed.collect())


def whole_ids(text, end):
    encoder = tokens.encoder(TOKENIZER)._tokenizer
    return np.array([*encoder.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_cached_encoding_equals_whole_encoding():
    for text in ["a  b", " it's  we'll\n\n x", "x<|endoftext|>  <|endoftext|> y", "a\x1fb \x1c c", "日本 語 ½ x²", "\n  \n"]:
        assert tokens.encoder(TOKENIZER).encode(text) == whole_ids(text, 0)[:-1].tobytes()


def test_token_files_round_trip(docs, empty):
    rows = token_files.read_token_files(token_files.token_files(docs, TOKENIZER, file_tokens=500)).collect()
    texts, start = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    assert len(rows) == docs.count()
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = whole_ids(texts[r["doc_id"]], 0)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    wide = np.array([5, 1 << 20, 5, 70_000, *range(70_000)], np.uint32)
    assert (token_files.unpack_ids(*token_files.pack_ids(wide), len(wide)) == wide).all()
    assert token_files.read_token_files(token_files.token_files(empty, TOKENIZER)).count() == 0


def test_packing(docs, empty):
    """Every document is cut as it should be, and the pieces of a sequence follow each other without gaps."""
    rows = sequence_packing.pack_sequences(sequence_packing.token_pieces(docs, TOKENIZER, capacity=64), capacity=64).collect()
    ends, pieces = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        pieces.setdefault(r["doc_id"], set()).add((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.1 * sum(r["length"] for r in rows) / 64 + 1
    for r in docs.collect():
        ids = whole_ids(r["text"], 2)
        starts = [0, *range((len(ids) - 1) % 64 + 1, len(ids), 64)]
        cuts = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        assert pieces[r["doc_id"]] == {(i, a, len(cut), zlib.crc32(cut.tobytes())) for i, (a, cut) in enumerate(zip(starts, cuts, strict=True))}
    assert len(rows) == sum(len(pieces[r["doc_id"]]) for r in docs.collect())
    assert sequence_packing.pack_sequences(sequence_packing.token_pieces(empty, TOKENIZER)).count() == 0


@pytest.mark.parametrize(
    "lengths",
    [lambda r: r.randint(1, 1024), lambda r: r.randint(200, 699), lambda r: min(1024, int(r.expovariate(1 / 120)) + 1), lambda r: r.randint(300, 360)],
)
def test_packing_needs_no_more_sequences_than_best_fit(lengths):
    rng = random.Random(6)
    counts = {}
    for _ in range(30_000):
        length = lengths(rng)
        counts[length] = counts.get(length, 0) + 1
    patterns, used = sequence_packing.packing_patterns(counts, 1024), {}
    for pattern, times in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            used[length] = used.get(length, 0) + times
    assert used == counts
    alone = sequence_packing._best_fit(sorted(counts.items(), reverse=True), 1024)
    assert sum(n for _, n in patterns) <= sum(n for _, n in alone)


def test_similar_documents(docs, empty):
    sets = {}
    for r in docs.collect():
        words = WORD.findall(r["text"] or "")
        sets[r["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, s in sets.items():
            for b, t in sets.items():
                if s and 100 * len(s & t) >= 75 * len(s | t) and parent[a] != parent[b]:
                    parent[a] = parent[b] = min(parent[a], parent[b])
                    changed = True
    rows = jaccard_join.join_similar(docs).collect()
    assert len(rows) == docs.count()
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), parent[r["doc_id"]]) for r in rows)
    assert jaccard_join.join_similar(empty).count() == 0


def test_similar_documents_in_blocks_larger_than_a_task(docs, monkeypatch):
    whole = {(r["doc_id"], r["component_id"]) for r in jaccard_join.join_similar(docs).collect()}
    monkeypatch.setattr(jaccard_join, "SETS_PER_TASK", 1)
    assert {(r["doc_id"], r["component_id"]) for r in jaccard_join.join_similar(docs).collect()} == whole


def test_shingles_take_as_much_room_in_many_parts(docs):
    """The parts grow with the corpus; a shingle sends 12 bytes to them at most."""
    for parts in (26, 15_000):
        sent = jaccard_join._dealt(docs, parts).where("ids is null").selectExpr("sum(length(tokens)) as t", "sum(length(counts)) as c").first()
        assert sent["c"] <= 2 * sent["t"]
    few, many = ({tuple(r) for r in jaccard_join._recurring(docs, parts).select("doc_id", "n_shingles", "shared").collect()} for parts in (3, 40))
    assert few == many


def test_places_of_shingles_take_two_bytes_in_any_number_of_parts(docs):
    for parts in (3, 15_000):
        sent = jaccard_join._dealt(docs, parts).where("ids is null").selectExpr("sum(length(tokens)) as t", "sum(length(counts)) as c").first()
        assert 2 * sent["c"] == sent["t"]


def test_packed_shingles_come_in_small_rows(spark):
    """Made-up texts: 4000 of 300 words, and 40 of 30,000 words."""
    few = "concat_ws(' ', transform(sequence(1, {}), i -> concat('w', id, '_', i)))"
    texts = spark.range(4000, numPartitions=1).selectExpr("id as doc_id", few.format(300) + " as text")
    for docs in (texts, spark.range(40, numPartitions=1).selectExpr("id as doc_id", few.format(30_000) + " as text")):
        dealt = jaccard_join._dealt(docs, 4).selectExpr("max(length(tokens))", "max(length(counts))").first()
        packed = docs.mapInArrow(jaccard_join._packs, jaccard_join._PACK_FIELDS).selectExpr("max(length(tokens))").first()
        assert max(*dealt, *packed) < 700_000


def test_marking_recurring_shingles_takes_little_memory():
    """Three million made-up shingles in one part of the hash range; one in ten documents repeats another's."""
    sets = np.random.default_rng(1).integers(0, 1 << 32, (100, 30_000), np.uint32)
    sets[1::10] = sets[::10]
    places = jaccard_join._packed_places(np.repeat(np.arange(100), 300))
    rows = [{"part": 0, "batch": i, "tokens": s.tobytes(), "counts": places} for i, s in enumerate(sets)]
    batch = jaccard_join._rows(jaccard_join._PART_SCHEMA, rows)
    del rows
    tracemalloc.start()
    marked = {r["batch"]: len(r["counts"]) // 2 for out in jaccard_join.mark_recurring([batch]) for r in out.to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {i for i, n in marked.items() if n == 30_000} == {i for i in range(100) if i % 10 < 2}
    assert peak < 60e6, peak


def test_chance_connects_no_sets(spark):
    """Each text quotes five words of the next one; only the last two are similar."""
    words = [f"w{i}" for i in range(60 * 20 + 5)]
    rows = [(i, " ".join(words[20 * i : 20 * i + 25])) for i in range(60)]
    rows.append((60, rows[-1][1] + " more"))
    packs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2).mapInArrow(jaccard_join._packs, jaccard_join._PACK_FIELDS)
    blocks = jaccard_join._blocks(stored(packs, "packs"), 3)
    assert {tuple(r) for r in blocks.collect()} == {(59, 59), (60, 59)}
    assert {(r["doc_id"], len(r["tokens"]) // 8) for r in jaccard_join._unpacked(packs).collect()} == {(i, 21 + (i == 60)) for i in range(61)}


def test_texts_are_not_shuffled_to_drop_copies(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jaccard_join.keep_first_copies(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stages_keep_columns_of_any_name(spark, docs):
    """One of two made-up copies stays, with columns that operators might use themselves."""
    text = " ".join(f"abc{i} bad head cab" for i in range(9))
    rows = [(1, text, None, 7, 8, 9), (2, text, None, 7, 8, 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, _found int, _copy int, `a.b` int")
    kept = jaccard_join.keep_first_copies(language_id.keep_recognised(table, language_id.learn_profiles(docs)))
    assert kept.columns == table.columns
    assert [tuple(r) for r in kept.collect()] == [(1, text, "aa", 7, 8, 9)]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8).round(1)]) for i in range(300)]
    odd = [(300, None), (350, [0.1, None]), (400, [float("nan")] * 8), (450, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(np.array([np.float32(v) for _, v in rows]).astype(float) * 256).astype(int)
    wanted = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        wanted |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in bit_sliced_search.nearest(table).collect()} == wanted
    assert bit_sliced_search.nearest(table.limit(0)).count() == 0


def test_search_in_a_grid_of_tasks(spark, monkeypatch):
    """Small parts and repeated ids give the same rows as one task."""
    rng = np.random.default_rng(2)
    rows = [(i % 190, [float(x) for x in rng.normal(0, 3, 4).round(1)]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = sorted(map(tuple, bit_sliced_search.nearest(table, query_every=5).collect()))
    for name, value in {"ROWS_PER_BLOCK": 30, "QUERIES_PER_CHUNK": 4, "BLOCKS_PER_TASK": 2, "CHUNKS_PER_TASK": 3, "_TASKS": 1}.items():
        monkeypatch.setattr(bit_sliced_search, name, value)
    assert sorted(map(tuple, bit_sliced_search.nearest(table, query_every=5).collect())) == whole


def test_search_tasks_grow_slowly():
    """Fifteen million rows need hundreds of tasks, not one for each block and chunk of queries."""
    index_parts, query_parts = bit_sliced_search._grid(15_000_000 // bit_sliced_search.ROWS_PER_BLOCK, 300_000)
    assert index_parts * query_parts < 1000


def test_licences(spark, docs):
    more = [(900, "x\nThis tool is licensed under the GNU General Public License version 2."), (901, "The driver lost her licence.")]
    found = licence_scan.scan_licences(docs.select("doc_id", "text").union(spark.createDataFrame(more, "a long, b string"))).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"], r["confirmed"]) for r in found] == [(900, 1, "gpl", True)]


def test_licences_by_short_names_and_disclaimers(spark, docs):
    """Made-up notices, one of them inside a longer text."""
    notices = [
        ("Released under LGPL-2.1.", "gpl"), ("Covered by the AGPLv3.", "gpl"), ("Available under CC-BY-SA-4.0.", "creative_commons"),
        ("Distributed under MPL 2.0.", "mozilla"), ("Released under Apache 2.0.", "apache"),
        ('The tool is provided "as is", without warranty.', "disclaimer"),
        ("We thank all who sent us maps of the river and its old mills. Licensed under the MIT License.", "mit"),
        ("SPDX-License-Identifier: EPL-2.0", "eclipse"),
        ("This is free and unencumbered software released into the public domain.", "public_domain"),
        ("Licensed under the EUPL", "eupl"), ("Alle Rechte vorbehalten.", "proprietary"),
        ("Distributed under the Eclipse Public License 2.0", "eclipse"),
        ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
         " from this software without specific prior written permission.", "bsd"),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit"),
        ("The film was released under another name.", None), ("The council may refuse a licence to a bar.", None),
    ]
    more = spark.createDataFrame([(900 + i, text) for i, (text, _) in enumerate(notices)], "a long, b string")
    found = {r["doc_id"]: r["family"] for r in licence_scan.scan_licences(docs.select("doc_id", "text").union(more)).collect()}
    assert found == {900 + i: family for i, (_, family) in enumerate(notices) if family}


@pytest.mark.parametrize(
    ("text", "spans"),  # made-up addresses and numbers
    [
        ("write a.b@mail.example.com now", "email:6:26"),
        ("john [at] mail (dot) example (dot) org.", "email:0:38"),
        ("＋1 (234) 555-0000", "phone:0:17"),
        ("ask jane at example dot se", "email:4:26"),
        ("ask jane at example [dot] com", "email:4:29"),
        ("jane.doe at example.com", "email:0:23"),
        ("have a look at example.com, at the dot in it, at noon.It is", ""),
        ("jane@gmai\u04cf.com", "email:0:14"),
        ("\U0001d423ane@\u051dork.com", "email:0:13"),
        ("ja\u200bne@exam\u200bple.com ok", "email:0:18"),
        ("john (dot) smith@example.com", "email:0:28,email:11:28"),
        ("look at the dot and one two of these", ""),
        ("1.2.3.4 and 1.2.3.999", "ip:0:7"),
        ("1.2.3." + "0" * 5000 + "1", "ip:0:5007"),
        ("1.2.3." + "9" * 5000, ""),
        ("The team at google.com. We stayed at booking.com. Prices at walmart.com fell. Contact us at example.com", ""),
        ("email jane at example.com", "email:6:25"),
        (None, ""),
    ],
)
def test_personal_data(spark, text, spans):
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.find_personal_data(table).first()["spans"] == spans


# The plain patterns, as they are defined; matches that fail a test are dropped without looking for shorter ones.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True, "phone": 8 <= len(digits) <= 15}[kind]


def test_plain_personal_data_equals_its_patterns(spark):
    """Made-up strings of the characters that identifiers consist of."""
    rng = random.Random(8)
    pieces = ["4111 1111 1111 1111", "@", ".", "a@b.c", "1.2.3.4", "+1 (23) 4567-89", " ", "-", "0", "25", "9" * 5, "x", "+", "\n", "é", "("]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = [(kind, m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if passes(kind, m[0])]
        written = ",".join(f"{kind}:{a}:{b}" for kind, (a, b) in spans)
        assert got[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, _ in spans) for kind in PATTERNS]


def test_many_addresses_take_linear_time():
    """Made-up addresses; doubling them would take four times as long if all were compared with each other."""

    def seconds(n):
        text = "you [at] example.com " + "a.b@example.com " * n
        plain, start = personal_data.plain_spans(text), time.perf_counter()
        assert personal_data.disguised_spans(text, plain)["email"] == [(0, 20)]
        return time.perf_counter() - start

    assert min(seconds(40_000) for _ in range(3)) < 10 * min(seconds(10_000) for _ in range(3))


def test_masking_keeps_rows_and_columns(spark):
    """One made-up address."""
    rows = [(1, "mail a@b.example now", 20, 7), (2, None, 0, 8), (3, "", 0, 9)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_chars int, `a.b` int"))
    assert [tuple(r) for r in masked.orderBy("doc_id").collect()] == [(1, "mail <EMAIL> now", 16, 7), (2, None, 0, 8), (3, "", 0, 9)]
