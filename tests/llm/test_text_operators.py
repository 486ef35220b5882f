"""Operators against brute force, libraries and exact round trips."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm import decontamination, language, obfuscation, pieces, quality, sharding, simhash, token_counts, token_files, toxicity, url_lists
from tradeflow.llm.byte_pairs import default_tokenizer, id_table
from tradeflow.llm.chunks import clean, spaced_chunks
from tradeflow.llm.components import components
from tradeflow.llm.hot_keys import join_split, split_keys
from tradeflow.session import new_work_dir

TEXTS = st.lists(st.text(alphabet=st.sampled_from(list("ab 'sé▁\n\t.1\x1e\x1f\xa0語")), max_size=25), min_size=1, max_size=8)


def rows_of(ids, counts):
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_pieces_equal_the_library(texts):
    model = pieces.default_model()
    found = pieces.piece_table(model).encode(*pieces.marked_words(clean(pa.array(texts, pa.string()))))
    assert rows_of(*found) == pieces.processor(model).encode(texts)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from(["", "<|endoftext|>", " <|endoftext|>", "<|endoftext|> ", "<|endoftext|"]))
def test_byte_pairs_equal_the_library(texts, end):
    path = default_tokenizer()
    texts = [end.join([text, text]) for text in texts]
    found = id_table(path).encode(*spaced_chunks(clean(pa.array(texts, pa.string()))))
    assert rows_of(*found) == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_piece_round_trip(docs):
    encoded = pieces.encode(docs, ["doc_id", "text"])
    for row in pieces.decode(encoded, ["text", "ids"]).collect():
        assert row["ids"][-1] == 2
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_shards_are_exact_and_gapless(docs, nothing):
    for shards, slices in ((5, 200_000), (40, 1), (1, 2)):
        found = sharding.shard_rows(docs, shards, rows_per_slice=slices).collect()
        assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
        slots = defaultdict(list)
        for r in found:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[s]) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 1
    assert sharding.shard_rows(nothing, 3).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    expected = np.random.default_rng(2).hypergeometric(30, 70, 20, 100_000)
    assert abs(np.mean(draws) - expected.mean()) < 0.15 and abs(np.std(draws) - expected.std()) < 0.15
    assert abs(sharding.hypergeometric(rng, 10 ** 10, 10 ** 10, 10 ** 8) - 5 * 10 ** 7) < 10 ** 5


def test_matrix_rows_add_up():
    before = np.array([0, 7, 7, 30, 100])
    rows = [sharding.matrix_row(before, i, 6, seed=3) for i in range(4)]
    assert [int(r.sum()) for r in rows] == [7, 0, 23, 70]
    assert sorted(np.sum(rows, axis=0).tolist()) == [16, 16, 17, 17, 17, 17]


def test_covering_masks_leave_no_pair_apart():
    rng = random.Random(5)
    masks = simhash.covering_masks((1 << 64) - 1, 3)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(mask & flipped == 0 for mask in masks)


@pytest.mark.parametrize("limit", [1000, 4])
def test_near_links_reach_every_neighbour(spark, limit):
    rng = random.Random(7)
    heads = [rng.getrandbits(64) for _ in range(12)]
    points = {h ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for h in heads for _ in range(12)}
    nodes = dict(enumerate(sorted(points)))
    links = simhash.near_links(spark.createDataFrame([(simhash.signed(p), i) for i, p in nodes.items()], "bits long, node long"), 3, limit)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    parent = {i: i for i in nodes}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in nodes:
        for j in range(i):
            if (nodes[i] ^ nodes[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert {i: found.get(i, i) for i in nodes} == {i: root(i) for i in nodes}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select("id", (F.col("id") - 1).alias("to"))
    assert {r["component"] for r in components(links).collect()} == {0}


def test_hot_keys_are_joined_in_slices(spark):
    rows = spark.range(4000).selectExpr("id", "case when id % 4 = 0 then null when id % 4 < 3 then 7 else id end as k")
    other = spark.createDataFrame([(7, "a"), (7, "b"), (11, "c"), (-1, "d")], "k long, name string")
    got, plain = join_split(rows, other, "k", "left"), rows.join(other, "k", "left")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect())) and got.columns == plain.columns
    one, two = split_keys(rows, other, "k")
    assert one.groupBy("k", "__slice").count().agg({"count": "max"}).first()[0] < 30  # of 2000 rows with one key
    assert two.where("k <> 7").count() == 2
    assert join_split(rows.limit(0), other, "k").count() == 0


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    by_id = {k: v for (k, _), v in found.items()}
    assert by_id[9] == 1 and by_id[3] == by_id[4] == by_id[5] == 3 and by_id[None] is None
    assert found[3, "0" * 16] == 3
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    import corpus_pipeline

    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(2, first), (1, first), (2, second), (3, third), (3, third), (None, first)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, first), (2, second), (3, third), (None, first)])


def test_edited_passages_are_found(spark, docs, nothing):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 60)))) for i in range(150)] + [(None, "no id"), (900, None), (901, "short")]
    texts, expected = [], set()
    for i, item in items[:150]:
        passage = item.split()
        for _ in range(int(0.15 * len(passage))):
            passage[rng.randrange(len(passage))] = rng.choice(words)
        texts.append((i, " ".join(rng.choices(words, k=300) + passage + rng.choices(words, k=300)).upper()))
        expected.add((i, i))
    texts += [(1000 + i, " ".join(rng.choices(words, k=600))) for i in range(100)]
    listed = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"), listed, ["doc_id"], block=100)
    hits = {(r["doc_id"], p["item"]) for r in found.collect() for p in r["passages"]}
    assert hits <= expected and len(hits) >= 0.95 * len(expected)
    assert decontamination.find_passages(docs, listed.limit(0), ["doc_id"]).count() == docs.count()
    assert decontamination.find_passages(nothing, listed, ["doc_id"]).count() == 0


@pytest.mark.parametrize("size", [10, 15, 20, 40])
def test_passages_at_the_edit_limit_are_found(size):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=size))) for i in range(1000)]
    texts = []
    for _, item in items:
        passage = item.split()
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            passage[at:at + 1] = rng.choice([[], rng.choices(words, k=1), [passage[at], rng.choice(words)]])
        texts.append(" ".join(rng.choices(words, k=30) + passage + rng.choices(words, k=30)))
    index = decontamination.ItemIndex(items, decontamination.Radius())
    rows = index.segment(texts)
    found = index.search(np.array(sum(rows, []), dtype=np.int32), np.cumsum([len(r) for r in rows]))
    assert len({text for text, item, _, _ in found if text == item}) >= 0.99 * len(items)


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "sun"), (3, "what is the capital of France"), (4, "?!"), (5, "of France sun")], "item_id long, text string")
    texts = [(1, "he asked: who wrote 'Hamlet'"), (2, "who once wrote hamlet"), (3, "the capital of france"), (4, "SUN and sun"), (5, "so what is the capital of France"), (6, "sun who wrote"), (7, "hamlet")]
    found = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), items, ["doc_id"])
    assert {(r["doc_id"], *p) for r in found.collect() for p in r["passages"]} == {(1, 1, 2, 0), (4, 2, 0, 0), (5, 3, 1, 0), (6, 2, 0, 0)}


def test_passages_equal_an_exhaustive_search():
    """Every item against every place of every text, by a plain edit table."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    items = [(i, rng.choices(words, k=rng.randint(3, 30))) for i in range(25)]
    texts = []
    for _, item in items * 3:
        passage = list(item)
        for _ in range(rng.randint(0, len(item) // 4)):
            passage[rng.randrange(len(passage))] = rng.choice(words)
        texts.append(rng.choices(words, k=20) + passage + rng.choices(words, k=20))

    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            below = [i]
            for j, other in enumerate(text, 1):
                below.append(min(row[j - 1] + (word != other), row[j] + 1, below[-1] + 1))
            row = below
        return min(row)

    expected = {(t, i, fewest_edits(item, text)) for t, text in enumerate(texts) for i, item in items}
    expected = {(t, i, e) for t, i, e in expected if e <= (int(0.2 * len(items[i][1])) if len(items[i][1]) >= 8 else 0)}
    index = decontamination.ItemIndex([(i, " ".join(item)) for i, item in items], decontamination.Radius())
    rows = index.segment([" ".join(text) for text in texts])
    found = index.search(np.array(sum(rows, []), dtype=np.int32), np.cumsum([len(r) for r in rows]))
    hits = {(t, i, e) for t, i, _, e in found}
    assert hits <= expected and len(hits) >= 0.98 * len(expected) > 50


def test_leaks_of_a_long_benchmark_are_dropped(spark, tmp_path):
    """More items than are searched at once; all texts are made up."""
    import corpus_pipeline

    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(10))) for i in range(20_100)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, "before " + items[0][1]), (2, items[20_099][1] + " after"), (3, items[5][1] + " and " + items[20_050][1]), (4, "no leak " * 20), (4, "no leak " * 20), (5, None)]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 4, 5]


def test_quality_measures(docs, nothing):
    for row in quality.judge(quality.measure(docs)).collect():
        text = row["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(nothing).count() == 0


def test_languages_of_held_out_texts(spark, docs, nothing):
    rng = random.Random(4)
    lexicon = {"en": "the of and house water bring with light".split(), "de": "der die und haus wasser bringen mit licht".split()}
    rows = [(i, " ".join(rng.choices(lexicon[lang], k=12)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(known.where("doc_id < 60"))
    guessed = language.identify(known.where("doc_id >= 60"), model, ["lang"]).collect()
    assert all(r["guess"]["lang"] == r["lang"] for r in guessed)
    odd = {r["doc_id"]: r["guess"] for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert odd[3]["lang"] == odd[5]["lang"] == "und" and all(0 <= g["score"] <= 1 for g in odd.values())
    assert language.identify(docs, language.train(known.limit(0)), ["doc_id"]).where("guess.lang <> 'und'").count() == 0
    assert language.identify(nothing, model, ["doc_id"]).count() == 0


def test_forward_pass_sums_all_segmentations():
    model = pieces.default_model()
    loaded = pieces.processor(model)
    table = np.log(np.random.default_rng(0).dirichlet(np.ones(loaded.get_piece_size()), size=2).T)
    scores = language.WordScores(language.LanguageModel(("a", "b"), table), model)
    known = {loaded.id_to_piece(i): i for i in range(loaded.get_piece_size()) if not loaded.is_byte(i) and not loaded.is_control(i) and not loaded.is_unknown(i)}

    def total(word, lang):
        if not word:
            return 1.0
        return sum(np.exp(table[known[word[:k]], lang]) * total(word[k:], lang) for k in range(1, len(word) + 1) if word[:k] in known)

    words = ["house", "a", "lights"]
    codes = scores.codes(words)
    for word, code in zip(words, codes):
        assert np.allclose(np.exp(scores.scores[code]), [total("▁" + word, lang) for lang in (0, 1)])


def test_url_lists_hold_at_their_time(spark):
    events = spark.createDataFrame([("a.com", "block", 10), ("a.com", "delist", 20), ("a.com", "block", 30), ("x.a.com/ok", "allow", 5), (None, "block", 1), ("b.com", None, 1)], "pattern string, action string, at long")
    captures = [(1, "http://x.a.com/p", 9), (2, "http://x.a.com/p", 10), (3, "https://A.com", 20), (4, "http://x.a.com/ok/1?q", 35), (5, "http://x.a.com:80/no", 35), (6, None, 35), (7, "no url", 35), (8, "http://a.com/", None), (2, "http://x.a.com/p", 10)]
    found = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at long"), events).collect()
    assert {r["page_id"]: (r["blocked"], r["pattern"]) for r in found} == {
        1: (False, None), 2: (True, "a.com"), 3: (False, None), 4: (False, "x.a.com/ok"), 5: (True, "a.com"), 6: (False, None), 7: (False, None), 8: (False, None)}
    assert len(found) == 8


def test_crossing_tokens_go_to_the_larger_part():
    assert token_counts.attribute(np.array([2, 6, 7, 12]), np.array([3, 5, 12])).tolist() == [0, 1, 2, 2]


def test_lines_add_up_to_the_document(docs):
    totals = {r["doc_id"]: len(r["ids"]) - 1 for r in token_files.token_ids(docs, ["doc_id"]).distinct().collect()}
    counted = token_counts.section_tokens(docs.distinct(), ["doc_id"]).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted} == {k: n for k, n in totals.items() if n}


def test_disguised_words_are_restored(spark):
    corpus = spark.createDataFrame([("stupid people say that a cool idiot is an idiot and a stupid fool",)] * 50, "text string")
    restorer = obfuscation.Restorer(obfuscation.character_counts(corpus))
    assert [restorer.word(w) for w in ("1d10t", "$tupid", "stuuuupid", "fool", "2024")] == ["idiot", "stupid", "stupid", "fool", "2024"]
    assert "idiot" in restorer.join_spaced("an i d i o t here")
    for token, plain in (("stuupid", "stupid"), ("id107", "idiot"), ('"$tupid!",', "stupid"), ("a$$", "ass"), ("cool", "cool"), ("book", "book")):
        assert plain in restorer.readings(token)


def test_toxicity_of_held_out_texts(spark, docs, nothing):
    rng = random.Random(6)
    plain, bad = "the of and house water bring with light river stone".split(), ["idiot", "moron", "scum"]
    rows = [(i, " ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(known.select("doc_id", "text"), known.where("doc_id < 300").select("doc_id", "toxic"))
    held = toxicity.score(known.where("doc_id >= 300"), model, ["toxic"]).collect()
    assert all((r["score"] >= 0.5) == r["toxic"] for r in held)
    disguised = spark.createDataFrame([("the house of water 1d10t m0r0n and light",)], "text string")
    assert toxicity.score(disguised, model, []).first()["score"] > 0.5
    # Made-up texts whose only toxic word is disguised by one doubled letter, at its end or after a quote mark.
    spelt = spark.createDataFrame([(f"the house of water {w} {w} and light",) for w in ("mooron", "id107", '"$cum"')], "text string")
    assert toxicity.score(spelt, model, []).where("score <= 0.5").count() == 0
    assert toxicity.score(docs, model, ["doc_id"]).where("score is null or score >= 0.5").count() == 0
    assert toxicity.score(nothing, model, ["doc_id"]).count() == 0
    unlabelled = toxicity.train(docs, known.select("doc_id", "toxic").limit(0))
    assert toxicity.score(docs, unlabelled, ["doc_id"]).where("score > 0.1").count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 300), max_size=30), max_size=5))
def test_packed_numbers_round_trip(lists):
    values, counts = [v for x in lists for v in x], np.array([len(x) for x in lists], dtype=np.int64)
    control, data = token_files.pack(np.array(values, dtype=np.uint32), counts)
    assert token_files.unpack(control, data, counts).tolist() == values
    for i, own in enumerate(lists):
        assert token_files.unpack(control[i:i + 1], data[i:i + 1], counts[i:i + 1]).tolist() == own


def test_token_files_round_trip(spark, docs, nothing):
    encoded = token_files.token_ids(docs, ["doc_id"])
    path = new_work_dir(spark, "token-file-test")
    token_files.write_token_files(token_files.token_ids(docs, ["doc_id"], as_bytes=True), path)
    found = token_files.read_token_files(spark, path).collect()
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in found) == Counter((r["doc_id"], tuple(r["ids"])) for r in encoded.collect())
    at = 0
    for r in sorted(found, key=lambda r: r["start"]):
        assert (r["start"], r["n_tokens"]) == (at, len(r["ids"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        at += r["n_tokens"]
    ordered = [r["doc_id"] for r in sorted(found, key=lambda r: r["start"]) if r["doc_id"] is not None]
    assert ordered == sorted(ordered)
    path = new_work_dir(spark, "empty-token-file-test")
    token_files.write_token_files(token_files.token_ids(nothing, ["doc_id"], as_bytes=True), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_pipeline_stages_keep_their_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    documents = corpus_pipeline.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.schema.names == documents.schema.names
        assert kept.exceptAll(documents).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0
