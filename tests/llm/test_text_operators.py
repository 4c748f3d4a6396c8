"""Corpus operators against plain versions, on small invented tables with odd rows."""

import base64
import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from diamondlake.llm import (
    byte_bpe,
    decontaminate,
    language_model,
    near_duplicates,
    passages,
    quality,
    token_files,
)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "a", "It's  İstanbuĺ ǅ 12³\n\n x\x1c\x85y", "<|endoftext|> 🙂🙂", "z" * 5000]
SCHEMA = "doc_id long, text string, ids string, score string"


def words(seed, count):
    generator = random.Random(seed)
    return [f"w{generator.randrange(5000)}" for _ in range(count)]


def table(spark, texts):
    """Documents numbered from 0, with extra columns named like results."""
    return spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)], SCHEMA)


def test_byte_bpe_matches_tiktoken_and_decodes(spark):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    expected = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    df = table(spark, [*ODD, *ODD])
    rows = byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS).orderBy("doc_id").collect()
    assert len(rows) == 2 * len(ODD)
    for row, text in zip(rows, [*ODD, *ODD], strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(text or "")
        assert bytes(row.data) == (text or "").encode()
    assert byte_bpe.encode(df.limit(0), RANKS).count() == 0


def test_direct_codes_read_any_range():
    ids = np.random.default_rng(0).integers(0, 1 << 20, 5000).astype(np.uint32)
    ids[::3] %= 256
    ids[7] = 2**32 - 1
    for count in (0, 1, 511, 512, 1024, 5000):
        codes = token_files.DirectCodes(token_files.pack_codes(ids[:count]))
        assert len(codes) == count
        for start, stop in ((0, count), (count // 3, count // 2), (max(0, count - 1), count)):
            assert codes.read(start, stop).tolist() == ids[start:stop].tolist()
        assert all(codes[k] == ids[k] for k in range(0, count, 97))


def test_token_file_round_trip(spark, scratch):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    path = f"{scratch}/tokens"
    texts = [*ODD, "Straße. ÀÉ,% É\u0301! a\u0338= ABC_ Don't.'s x--'t ªº Σας) ǅ. İI ÿŸ?!"]
    token_files.write_token_file(table(spark, texts), path, WORDS, end_id=1, segment_tokens=4)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    rows = token_files.read_documents(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == [0, *np.cumsum(list(map(len, expected)))[:-1]]
    joined = list(itertools.chain(*expected))
    assert token_files.read_tokens(spark, path, 2, 9).tolist() == joined[2:9]
    token_files.write_token_file(table(spark, ODD).limit(0), f"{scratch}/none", WORDS, end_id=1)
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0


def test_tokens_equal_the_library_for_every_letter_beside_marks():
    with open(WORDS, encoding="utf-8") as file:
        ours = token_files.WordTokenizer(file.read())
    letters = [chr(k) for k in range(0x3000) if chr(k).isprintable() or k < 256]
    texts = [f"{c} a{c} {c}a. M{c}LL{c}. {c}'s {c}{c}, 1{c}2 _{c}-{c}" for c in letters]
    texts += ["don't DON'T 'Tis 'll's x''s", "<|endoftext|> a<|b <| |> <<||", "12 3\u00b2 \u00bd%", "a\x0bb\x1cc\x85d\xa0e\xadf"]
    library = ours.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [text for text, own in zip(texts, library, strict=True) if ours.encode(text).tolist() != own.ids] == []


def edited(text, places):
    return [f"edit{k}" if k in places else word for k, word in enumerate(text)]


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    lowest = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest, list(map(len, sets))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 8)  # so that a family spans tiles
    base = words(1, 200)
    chain = [edited(base, range(step)) for step in range(0, 60, 4)]  # each near the next
    near = [edited(base, {50 + k, 120, 130 + k}) for k in range(12)]
    texts = [" ".join(t) for t in [words(2, 80), *chain, *near, base, base, words(3, 2), words(3, 2)]]
    texts += [None, "", "  ", "ONE", "one", *[" ".join(words(k, 90)) for k in range(10, 20)]]
    lowest, sizes = brute_components(texts, 3, 85)
    rows = near_duplicates.near_duplicates(table(spark, texts), words=3, percent=85).collect()
    found = {row.doc_id: (row.component_id, row.n_shingles, row.kept) for row in rows}
    assert found == {k: (c, sizes[k], c == k) for k, c in enumerate(lowest)}
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("size", [4_000, 3])
def test_near_duplicates_meet_behind_other_texts_of_their_buckets(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", size)  # so that a bucket spans tiles
    base = list(dict.fromkeys(words(50, 200)))
    hashes = np.concatenate([near_duplicates.shingle_set(word, 1) for word in base])
    lowest = (hashes[:, None] * near_duplicates.FACTORS + near_duplicates.OFFSETS).argmin(axis=0)
    # Each of these few words has all minima of one band, so it starts a bucket of the others.
    first = [" ".join(base[k] for k in sorted(set(band))) for band in lowest.reshape(-1, near_duplicates.ROWS)]
    texts = [*first, *(" ".join(edited(base, {k, 60 + k, 120 + k})) for k in range(6))]
    expected, _ = brute_components(texts, 1, 80)
    assert expected[-6:] == [len(first)] * 6
    rows = near_duplicates.near_duplicates(table(spark, texts), words=1).collect()
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate(expected))


def test_passages_match_a_search_of_every_window(spark):
    shared, other = (" ".join(words(seed, 40)) for seed in (5, 6))
    texts = ["x" * 300, shared, None, f"start {shared} end", other[:49], other[:50], "", "x" * 120,
             f"{other[:90]} é {shared[30:110]}é", f"{other[:90]} è", "ab" * 100, "ba" * 40, shared]
    seen, expected = {}, {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], k) < k:
                gone[at : at + 50] = True
        kept = bytes(b for b, cut in zip(data, gone, strict=True) if not cut)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected[k] = (len(data), int(gone.sum()), spans, kept)
    df = table(spark, texts)
    rows = passages.remove_repeated_passages(df).collect()
    assert {r.doc_id: (*r.passages[:3], bytes(r.passages.kept)) for r in rows} == expected
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    readable = passages.remove_repeated_passages(df, whole_characters=True).collect()
    assert {r.doc_id: bytes(r.passages.kept).decode() for r in readable} == {
        k: kept.decode("utf-8", "ignore") for k, (*_, kept) in expected.items()
    }
    assert passages.remove_repeated_passages(df.limit(0)).count() == 0


def test_passages_are_found_across_the_blocks_of_long_texts(spark):
    letters = random.Random(7)
    shared = "".join(letters.choices("abcdefgh ", k=2 * passages.BLOCK + 5000))
    other = "".join(letters.choices("ijklmnop", k=1000))
    df = table(spark, [f"{other}{shared}", f"{other[::-1]}{shared}", f"{shared}{other[:199]}"])
    for length in (50, 200):
        found = {r.doc_id: r.passages for r in passages.remove_repeated_passages(df, length=length).collect()}
        assert (found[0].n_removed, found[1].n_removed) == (0, len(shared))
        assert found[1].n_spans == found[2].n_spans == 1
        assert found[2].n_removed == len(shared) + (0 if length == 200 else 199)
        assert bytes(found[1].kept).decode() == other[::-1]


def test_rare_names_of_repeats_are_kept():
    """A start whose name has no upper half still marks texts that begin alike as open."""
    documents = [np.array([k]) for k in (1, 2)]
    tuples = [(np.array([9], np.uint64), np.array([70 + k], np.uint64), np.array([0]), np.array([3])) for k in (1, 2)]
    (packed,) = passages._pack(documents, tuples, 1)
    assert passages._settle(pa.Table.from_batches([packed]))["open"].to_pylist() == [True, True]


def test_pipeline_stages_keep_columns_named_like_theirs(spark, tmp_path):
    text = " ".join(words(90, 60))
    docs = spark.createDataFrame(
        [(1, text, 1, 2, 3, 4, 5), (2, f"{text} end", 1, 2, 3, 4, 5), (3, " ".join(words(91, 60)), 1, 2, 3, 4, 5)],
        "doc_id long, text string, n_chars int, score int, cut int, leaks int, document int",
    )
    spark.createDataFrame([(1, words(91, 60)[0]), (2, " ".join(words(91, 60)[:20]))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame([(k, 1) for k in range(1, 4)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [row.text.strip() for row in cut] == [text, "end", " ".join(words(91, 60))]
    assert [(row.cut, row.document) for row in cut] == [(3, 5)] * 3
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in clean.collect()) == [1, 2]


def test_the_pipeline_cuts_repeated_passages_of_over_50_short_words(spark):
    shared = " ".join(random.Random(80).choices("abcdefghij", k=51))
    texts = [f"first{shared}end", f"second{shared}tail"]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert found[0].text == texts[0]
    assert shared not in found[1].text and found[1].n_chars == len(found[1].text) < 20


def test_every_tolerated_change_leaves_a_seed():
    for changed in itertools.combinations(range(20), 4):
        clean = "".join("0" if k in changed else "1" for k in range(20))
        assert any(
            all(clean[at + k] == "1" for k, bit in enumerate(mask) if bit == "1")
            for mask in decontaminate.MASKS for at in range(20 - len(mask) + 1)
        )


def test_benchmark_passages_are_found_despite_changes(spark):
    items = [words(30, 40), words(31, 15), words(32, 3)]
    benchmark = spark.createDataFrame(
        [(k, " ".join(item)) for k, item in enumerate(items)] + [(8, None), (9, "")],
        "item_id long, text string",
    )
    texts = [
        " ".join(words(40, 50) + edited(items[0], {3, 9, 17, 30}) + words(41, 50)),
        " ".join(edited(items[1], {4, 8, 12})), " ".join(edited(items[1], {1, 4, 8, 12})),
        " ".join(items[0][:16] + words(42, 30)), " ".join(items[0][:15] + words(42, 30)), " ".join(items[2]), None, "", " ".join(words(43, 500)),
    ]
    for block in (100_000, 2):
        found = decontaminate.benchmark_overlaps(table(spark, texts), benchmark, item_block=block)
        rows = {row.doc_id: [(o.item_id, o.position, o.matched) for o in row.overlaps] for row in found.collect()}
        assert rows == {0: [(0, 50, 36)], 1: [(1, 0, 12)], 2: [], 3: [(0, 0, 16)],
                        4: [], 5: [(2, 0, 3)], **{k: [] for k in range(6, 9)}}


def test_short_benchmark_items_are_found_despite_every_tolerated_change():
    for size in range(1, 13):
        item = words(70, size)
        benchmark = decontaminate.Benchmark([(1, " ".join(item))], decontaminate.MASKS, 20, 0.8)
        for changes in range(min(size, 3) + 1):
            for places in itertools.combinations(range(size), changes):
                text = " ".join(["before", *edited(item, places), "after"])
                assert bool(benchmark.overlaps(text)) == (size - changes >= 0.8 * size)


def test_quality_tells_held_out_texts_apart(spark):
    texts = [" ".join(words(k, 30)) for k in range(60)]
    texts += [" ".join(w.upper() + "!!" for w in words(k, 30)) for k in range(60, 90)]
    labels = spark.createDataFrame(
        [(k, int(k < 60)) for k in range(90) if k % 3] + [(0, None), (None, 1), (999, 0)],
        "doc_id long, quality int",
    )
    df = table(spark, [*texts, None, ""])
    model = quality.train(df, labels)
    scores = {row.doc_id: row.score for row in quality.score(df, model).collect()}
    assert all((scores[k] > 0.5) == (k < 60) for k in range(0, 90, 3))
    assert 0 <= scores[90] == scores[91] <= 1
    untaught = quality.train(df, labels.limit(0))
    assert quality.score(df, untaught).where("score between 0 and 1").count() == 92


def test_likelihoods_match_counted_words_and_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_WORDS", 20)  # so that some words are rare
    texts = [" ".join(words(k % 7, 40)) + " the The" for k in range(20)] + [None, "", "unseen"]
    rows = language_model.document_likelihoods(table(spark, texts), F.col("doc_id") < 15).collect()
    split = [(text or "").lower().split() + ["<end>"] for text in texts]
    trained = list(itertools.chain(*split[:15]))
    size = len(trained) + len(set(trained)) + 1
    for row in rows:
        own = split[row.doc_id]
        base = sum(math.log10((trained.count(word) + 1) / size) for word in own)
        assert row.base_score == pytest.approx(base, rel=1e-12)
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in trained for w in own))
        assert row.train_tokens == len(trained)
    scores = {row.doc_id: row.score for row in rows}
    assert scores[20] == scores[21] < 0 and scores[0] > 40 * scores[22]
    counts = np.random.default_rng(1).integers(0, 3, (2, 9, 256)) * (np.arange(9) > 0)[:, None]
    total = language_model.distributions([*counts, np.ones((9, 256))]).sum(axis=1)
    assert total == pytest.approx(np.ones(9))


def chance(followers, data, at):
    """The probability of one byte by partial matching, from the bytes that followed each context."""
    escape, ruled_out = 1.0, set()
    for length in range(5, -1, -1):
        counts = {b: n for b, n in followers.get(data[at - length : at], {}).items() if b not in ruled_out}
        if counts:
            total, given = sum(counts.values()), 0.5 * (len(counts) < 256 - len(ruled_out))
            if data[at] in counts:
                return escape * (counts[data[at]] - given) / total
            escape *= given * len(counts) / total
            ruled_out |= set(counts)
    return escape / (256 - len(ruled_out))


@pytest.mark.parametrize("size", [1 << 21, 300])
def test_contexts_seen_once_in_a_large_corpus_count(spark, monkeypatch, size):
    monkeypatch.setattr(language_model, "MAX_RUNS", size)  # so that some runs are rare
    texts = [" ".join(words(60 + k, 2000)) for k in range(15)]
    texts += ["Quick zebras jump é", "Quick zebras jump", "quick Zebras vex ü", None, ""]
    followers = {}
    for text in texts[:16]:
        data = bytes(5) + text.encode() + b"\xff"  # no text has this byte: it stands for the end
        for at, length in itertools.product(range(5, len(data)), range(6)):
            own = followers.setdefault(data[at - length : at], {})
            own[data[at]] = own.get(data[at], 0) + 1
    rows = language_model.document_likelihoods(table(spark, texts), F.col("doc_id") < 16).collect()
    scores = {row.doc_id: row.score for row in rows}
    for k in (0, *range(15, 20)):
        data = bytes(5) + (texts[k] or "").encode() + b"\xff"
        expected = sum(math.log10(chance(followers, data, at)) for at in range(5, len(data)))
        assert scores[k] == pytest.approx(expected, rel=1e-5)
