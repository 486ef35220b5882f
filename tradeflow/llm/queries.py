"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontamination, language, neighbours, pieces, quality, resampling, sharding, simhash, token_counts, token_files, toxicity
from tradeflow.session import new_work_dir

SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in random shards whose row counts differ by one at most."""
    placed = sharding.shard_rows(table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = pieces.encode(table(spark, data_dir, "documents"), ["doc_id"])
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    decoded = pieces.decode(digested, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with place and word edits."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.explode("passages").alias("p")).select(
        "doc_id", F.col("p.item").alias("item_id"), F.col("p.word").alias("first_word"), "p.edits")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    judged = quality.judge(quality.measure(table(spark, data_dir, "documents").select("doc_id", "text")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of them is held out of training."""
    documents = table(spark, data_dir, "documents")
    model = language.train(documents.where(id_fold(4) != 2))
    guessed = language.identify(documents, model, ["doc_id"])
    return guessed.select("doc_id", (id_fold(4) == 2).alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole."""
    return token_counts.section_tokens(table(spark, data_dir, "documents"), ["doc_id"])


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(documents, table(spark, data_dir, "labels").where(id_fold(5) != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out of training."""
    documents = table(spark, data_dir, "documents")
    scored = toxicity.score(documents, toxicity_model(spark, documents, data_dir), ["doc_id"])
    return scored.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token files, read back: where each starts, its length and checksum."""
    path = new_work_dir(spark, "token-files")
    encoded = token_files.token_ids(table(spark, data_dir, "documents"), ["doc_id"], as_bytes=True)
    token_files.write_token_files(encoded, path)
    return token_files.read_token_files(spark, path, with_ids=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all of them."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 20 = 0"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents drawn by how much they look like the benchmark's texts."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
