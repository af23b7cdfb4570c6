"""Corpus operators against brute force, on odd rows and on empty tables."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civicdesk.llm import chat, decontaminate, jobs, language, mixing, nearest, neardup, repeats, suffix_tree, tokens, warc
from tests.llm.rows import SPACED, documents, lower, odd_texts, prose


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts(), sources={4: None, 8: "b", 9: "b", 13: "c"}).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_near_duplicates_match_brute_force(odd):
    found = by_id(neardup.near_duplicates(odd, 3, 85))
    sets = {}
    for i, text in odd_texts().items():
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_are_compared_in_blocks(odd, monkeypatch):
    whole = {r.doc_id: r.component_id for r in neardup.near_duplicates(odd, 3, 85).collect()}
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 150)
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(odd, 3, 85).collect()} == whole


def test_superminhash_agreement_estimates_similarity():
    rng = np.random.default_rng(3)
    shared, left, right = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (600, 200, 200))
    rows = neardup.signatures(np.concatenate([shared, left, shared, right]), np.array([0, 800, 1600]))
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.15


def test_repeated_strings_match_brute_force(spark):
    texts = {i: t for i, t in odd_texts().items() if i != 13}
    found, seen = by_id(repeats.without_repeats(documents(spark, texts))), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(byte for byte, flag in zip(raw, gone) if not flag)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i]) == (i, len(raw), sum(gone), spans, kept)


def test_any_two_alignments_meet_in_the_cover():
    shifts = {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER}
    assert shifts == set(range(repeats.PERIOD))


def test_decontamination_matches_brute_force(spark, odd):
    passage = prose(2, 40)
    items = [(1, passage), (1, passage), (2, "ONE"), (3, None), (4, ""), (None, prose(1, 20)), (5, prose(99, 30))]
    found = by_id(decontaminate.benchmark_overlap(odd, spark.createDataFrame(items, "item_id long, text string")))
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), collections.defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for at in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[at : at + 13])].add(item)
    for i, text in odd_texts().items():
        words, hit, ids = word.findall(lower(text)), set(), set()
        for size, at in itertools.product({len(w) for w in windows}, range(len(words))):
            if (window := tuple(words[at : at + size])) in windows and len(window) == size:
                hit.update(range(at, at + size))
                ids |= windows[window]
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(str(x) for x in ids if x))


def test_mix_meets_its_targets_and_limits(spark):
    sources = {i: ["a", "b", None][(i % 10 > 5) + (i % 10 > 8)] for i in range(3000)}
    docs = documents(spark, {i: prose(i, i % 37) for i in sources}, sources=sources)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    taken = collections.Counter()
    for row in rows:
        taken[row["source"]] += row["size"] * row["copies"]
        assert 0 <= row["copies"] <= 3
    targets = {row["source"]: (row["target"], row["source_size"]) for row in rows}
    assert math.isclose(sum(t for t, _ in targets.values()), sum(s for _, s in targets.values()))
    assert targets[None][0] == 3 * targets[None][1]
    for source, (target, _) in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target
    assert mixing.mixed_documents(docs).count() == sum(row["copies"] for row in rows)


def test_language_is_learned_and_backs_off(spark):
    texts = {i: " ".join(["the thing was there", "der dinge waren hier"][i % 2].split()[: 1 + i % 4]) for i in range(40)}
    model = language.train(documents(spark, texts, {i: ["en", "de"][i % 2] for i in texts}))
    odd = documents(spark, {1: "THE THINGS", 2: "dingen", 3: None, 4: "12 !", 5: "字"})
    found = by_id(language.identify(odd, model))
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "de"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert by_id(language.identify(odd, language.train(odd)))[1].lang_pred == "und"


def test_token_files_give_back_every_token(odd):
    coder = Tokenizer.from_str(jobs.tokenizer_definition())
    found = by_id(tokens.read_token_digests(tokens.write_tokens(odd, jobs.tokenizer_definition(), 2)))
    start = 0
    for i, text in sorted(odd_texts().items()):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_encoded_as_in_their_text():
    coder, texts = Tokenizer.from_str(jobs.tokenizer_definition()), ["İ! don't.'s a<|endoftext|>b", None, "", "Σς x.y,, ½ é é.", "a\x1cb\x85c"]
    ids, offsets = tokens.WordTokenizer(jobs.tokenizer_definition()).encode(pa.array(texts))
    for text, first, last in zip(texts, offsets, offsets[1:]):
        assert ids[first:last].tolist() == coder.encode(text or "", add_special_tokens=False).ids


def test_each_word_is_encoded_once_whatever_its_case_and_marks():
    coder, whole = tokens.WordTokenizer(jobs.tokenizer_definition()), Tokenizer.from_str(jobs.tokenizer_definition())
    # Made up: special tokens in the wrong case, letters that only compose in lower case, and every plain letter.
    texts = ["Rain rain, RAIN& rain7 rAIN* Élan élan- ДОЖДЬ дождь)", "<|ENDOFTEXT|> x<|endoftext|>y. W\u030a w\u030a H\u0331", "it's IT'S rock'n'roll a''s b|c"]
    ids, offsets = coder.encode(pa.array(texts[:1]))
    assert set(coder.places) == {"rain", "élan", "дождь", ",", "&", "7", "*", "-", ")"}
    letters = [chr(c) for c in range(0x20, 0x500)]
    texts += [" ".join(letters), ".".join(letters), "a".join(letters)]
    ids, offsets = coder.encode(pa.array(texts))
    for text, first, last in zip(texts, offsets, offsets[1:]):
        assert ids[first:last].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_damaged_token_block_is_noticed():
    table = tokens.FrequencyTable.of(np.arange(1000, dtype=np.uint32) % 7)
    data = bytearray(table.encode(np.arange(1000, dtype=np.uint32) % 7))
    data[18] ^= 2
    with pytest.raises((ValueError, IndexError)):
        table.decode(memoryview(data), table.slots())


def test_scores_match_word_counts_and_beat_them_on_new_texts(spark, odd):
    # New texts in which what follows "the" and "of" is mostly settled, as in a language.
    settled = {100 + i: prose(200 + i, 80).replace("the ", "the red ").replace("of ", "of all ") for i in range(60)}
    texts = odd_texts() | settled
    found = by_id(suffix_tree.score_documents(documents(spark, texts), F.col("doc_id") % 5 != 0))
    words = {i: SPACED.findall(lower(text)) for i, text in texts.items()}
    counts = collections.Counter(word for i in words if i % 5 for word in words[i])
    ends = sum(i % 5 != 0 for i in words)
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for i, row in found.items():
        base = sum(math.log10((n + 1) / (total + distinct + 1)) for n in [ends, *(counts[word] for word in words[i])])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words[i]) + 1, 1 + sum(counts[w] > 0 for w in words[i]), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0
    held_out = [row for i, row in found.items() if i >= 100 and i % 5 == 0]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_every_common_context_predicts_the_next_word(spark, monkeypatch):
    # A made-up phrase of words that are rare in a large corpus, seen just often enough.
    monkeypatch.setattr(suffix_tree, "CHUNK_TEXT", 40_000)
    monkeypatch.setattr(suffix_tree, "PART_TEXT", 100_000)
    texts = {i: prose(i, 900) + (" north quay ferry landing" if i % 5 else "") for i in range(1, 100)}
    texts |= {100: "north quay ferry landing", 105: "x ferry landing north", 106: None}
    found = by_id(suffix_tree.score_documents(documents(spark, texts), F.col("doc_id") % 5 != 0))
    tokens = {i: [*SPACED.findall(lower(text)), ""] for i, text in texts.items()}
    following = collections.defaultdict(collections.Counter)
    for words in (tokens[i] for i in tokens if i % 5):
        for at, n in itertools.product(range(len(words)), range(4)):
            if n <= at:
                following[tuple(words[at - n : at])][words[at]] += 1
    counts = {context: sum(after.values()) for context, after in following.items()}
    states = set()
    for context, after in following.items():
        if context and counts[context] >= suffix_tree.LEAST_COUNT:
            shorter = context[1:]
            bits = sum(n * math.log2(n / counts[context] * counts[shorter] / following[shorter][word]) for word, n in after.items())
            if bits >= suffix_tree.LEAST_DIVERGENCE * counts[context] + 2 * len(after):
                states.add(context)
    assert {("north",), ("quay",), ("ferry",)} <= states
    for i, words in tokens.items():
        score = 0
        for at, word in enumerate(words):
            seen = following[()][word]
            chance = (seen - 0.75 * (word != "") if seen else 0.75 * (len(following[()]) - 1)) / counts[()]
            for context in (tuple(words[at - n : at]) for n in range(1, min(3, at) + 1)):
                if context in states:
                    chance = (max(0, following[context][word] - 0.75) + 0.75 * len(following[context]) * chance) / counts[context]
            score += math.log10(chance)
        assert math.isclose(found[i].score, score, rel_tol=1e-9)


def test_contexts_are_asked_for_by_short_numbers_that_none_share():
    numbers = suffix_tree._spread(np.arange(1 << 16), 16)
    assert len(np.unique(numbers)) == 1 << 16
    assert np.bincount(suffix_tree._part_of(numbers, 7)).min() > 9000
    # A twentieth of all pairs of 2,000 common words and 10,000 next words, of which a hash would take 5 bytes.
    keys = np.unique(suffix_tree._spread(np.random.default_rng(1).integers(0, 20_000_000, 1_000_000), 25)) >> np.uint64(39)
    assert len(suffix_tree._packed(np.diff(keys, prepend=np.uint64(0)))) < 1.2 * len(keys)


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) * rng.lognormal()).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    bad = [(400, None), (500, [None, 1.0]), (600, [float("nan")]), (700, [float("inf")])]
    frame = spark.createDataFrame(rows + bad + [(800, [1.0])], "vec_id long, embedding array<float>")
    found = [tuple(row) for row in nearest.largest_products(frame, F.col("vec_id") % 100 == 0).collect()]
    parts = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in frame.where("vec_id < 400 or vec_id = 800").collect()}
    expected = []
    for i in (i for i in parts if i % 100 == 0):
        scores = sorted((-sum(map(int.__mul__, parts[i], other)), j) for j, other in parts.items() if j != i)[:10]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)]
    assert sorted(found) == sorted(expected)


def test_very_long_vectors_take_part(spark):
    # Made-up lengths: products beyond what a double holds exactly, and beyond 64 bits.
    rows = [(0, [1.0, 2.0]), (1, [3e6, -1.0]), (2, [3e12, 5.0]), (3, [1e30, 0.0]), (4, [-1e30, 1.0]), (100, [5e8, 7.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(row) for row in nearest.largest_products(frame, F.col("vec_id") % 100 == 0).collect()]
    parts = {i: [math.floor(1024 * x) for x in vector] for i, vector in rows}
    expected = []
    for i in (0, 100):
        scores = {j: max(-(1 << 63), min((1 << 63) - 1, sum(map(int.__mul__, parts[i], parts[j])))) for j in parts if j != i}
        expected += [(i, rank, j, scores[j]) for rank, j in enumerate(sorted(scores, key=lambda j: (-scores[j], j)), 1)]
    assert sorted(found) == expected


@pytest.mark.parametrize("kind", ["int", "string", "long"])
def test_conversations_have_ids_of_any_type_or_none(spark, kind):
    # Made-up turns.
    rows = [(None, 1, "user", "a"), ("7", 1, "user", "b"), ("7", 2, "assistant", "c")]
    frame = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").withColumn("conv_id", F.col("conv_id").cast(kind))
    found = chat.format_conversations(frame)
    assert found.schema["conv_id"].dataType.simpleString().replace("bigint", "long") == kind
    assert sorted((str(row.conv_id), row.turn) for row in found.collect()) == [("7", 1), ("7", 2), ("None", 1)]


def test_archives_round_trip_and_look_up(spark):
    rows = [(1, "http://a.example.com/x#f", "<p>é</p>"), (2, None, None), (3, "https://A.example.com:443/x", "<p>é</p>"), (4, "b a\n", ""), (5, "http://c.example/", "\r\n\r\nx")]
    directory = warc.write_index(warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string")))
    found = by_id(warc.read_archives(directory), "page_id")
    for page_id, first, html in [(1, None, "<p>é</p>"), (2, None, ""), (3, 1, "<p>é</p>"), (4, 2, ""), (5, None, "\r\n\r\nx")]:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        got = found[page_id]
        assert (got.payload_bytes, got.payload_digest, got.refers_to) == (len(html.encode()), digest, first)
        assert got.record_type == ("revisit" if first else "response")
    captures = warc.lookup(directory, "http://a.example.com/x").orderBy("page_id").collect()
    assert [(record.page_id, record.payload) for record in captures] == [(1, "<p>é</p>".encode()), (3, None)]


def _least_cost(roles, state=chat.START):
    if not roles:
        return 0
    ways = []
    for after, role in enumerate(chat.ROLES):
        label = 0 if role == roles[0] else chat.RELABEL
        costs = [0] * (after in chat.FOLLOWERS[state]) + [chat.MERGE] * (after == state)
        costs += [chat.INSERT for middle in chat.FOLLOWERS[state] if middle and after in chat.FOLLOWERS[middle]]
        ways += [label + cost + _least_cost(roles[1:], after) for cost in costs]
    return min(ways)


def test_role_repair_is_cheapest_also_across_runs(spark, monkeypatch):
    # Made-up conversations with every order of four roles, one of them unknown.
    monkeypatch.setattr(chat, "RUN_ROWS", 3)
    orders = [*itertools.product(("system", "user", "assistant", None), repeat=4)]
    rows = [(i, turn, role, "hi <|im_end|>" if turn else None) for i, roles in enumerate(orders) for turn, role in enumerate(roles)]
    found = collections.defaultdict(list)
    for row in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect():
        found[row.conv_id].append(row)
    price = {"keep": 0, "merge": chat.MERGE, "insert": chat.INSERT, "relabel": chat.RELABEL}
    for i, roles in enumerate(orders):
        assert sum(price[part] for row in found[i] for part in row.action.split("+")) == _least_cost(roles)
        text = "".join(row.rendered for row in found[i])
        turns = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert text.count("<|im_end|>\n") == len(turns)
        assert all(chat.ROLES.index(b) in chat.FOLLOWERS[chat.ROLES.index(a)] for a, b in zip(turns, turns[1:]))


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    frames = [
        neardup.near_duplicates(empty),
        repeats.without_repeats(empty),
        decontaminate.benchmark_overlap(empty, items),
        mixing.mix_sources(empty),
        language.identify(empty, language.train(empty)),
        tokens.read_token_digests(tokens.write_tokens(empty, jobs.tokenizer_definition(), 2)),
        suffix_tree.score_documents(empty, F.lit(True)),
        nearest.largest_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        warc.read_archives(warc.write_index(warc.write_archives(pages))),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd, tmp_path):
    spark.createDataFrame([(1, prose(2, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd.withColumn("lang", F.lit("xx"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == odd.columns
        kept.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert kept[0] == set(odd_texts()) - {1, 2, 3}
    assert {4, 8, 9, 10, 12, 13} <= kept[1] and not {5, 6, 7, 11} & kept[1]
    assert kept[2] == kept[1] - {8, 9}
