"""Corpus preparation: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps;
the last returns their ids.  Stages before it keep all columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontamination, pieces, quality, simhash, toxicity
from tradeflow.llm.queries import table, toxicity_model
from tradeflow.session import reuse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    scored = toxicity.score(docs, toxicity_model(spark, docs, sf_dir), docs.columns, out="__toxicity")
    return scored.where(F.col("__toxicity") < 0.5).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each near-duplicate group.  Rows that
    repeat an id are judged each by its own text; of equal ones a single row
    stays.  Documents without an id stay."""
    rows = reuse(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.where("doc_id is not null"), "__row").join(rows.select("__row", "doc_id"), "__row")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "__row")).alias("first"))
    marked = rows.join(first.select("first.__row", F.lit(True).alias("__first")), "__row", "left")
    return marked.where("__first or doc_id is null").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"), docs.columns, out="__passages")
    return found.where(F.size("__passages") == 0).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, the end id last."""
    return pieces.encode(docs, ["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and reread."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = reuse(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
