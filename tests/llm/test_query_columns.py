"""What the queries return for each document, by plain Python over the same texts."""

import hashlib
import os
import re
import zlib

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tradeflow.llm import queries

BLANK = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    """A data folder whose documents have an id each, as the queries expect."""
    path = tmp_path_factory.mktemp("data")
    lines = "Buy # now * \nBuy # now * \n\n| x | <y> one two three one two three\nBuy # now * "
    made = [(11, lines, "x"), (12, "ÉCOLE Ab " * 40, "x"), (13, "a b c d", None), (14, "A B C d", None)]
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(docs.sparkSession.createDataFrame(made, docs.schema))
    rows.write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shard_columns(spark, folder, texts):
    for key, r in by_id(queries.document_shards(spark, folder)).items():
        data = (texts[key] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)


def test_piece_digests(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for key, r in by_id(queries.document_pieces(spark, folder)).items():
        ids = model.encode(texts[key] or "", add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), model.decode(ids))]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_token_file_columns(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = by_id(queries.document_token_files(spark, folder)), 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (start, len(ids), checksum)
        start += len(ids)


def test_fingerprints_and_groups(spark, folder, texts):
    def fingerprint(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = words(lower)
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {key: fingerprint(text) for key, text in texts.items()}
    group = {key: key for key in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_quality_measures(spark, folder, texts):
    for key, r in by_id(queries.document_quality(spark, folder)).items():
        text, w = texts[key] or "", words(texts[key])
        lines = [line for line in text.split("\n") if line.strip(BLANK)]
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} if len(w) < 1000 else set(range(len(w)))
        expected = [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.base_failed and r.kept)
