"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then all but one of each group of near
duplicates; sources are mixed to target weights, and the mix is packed.  Each
stage is written as Parquet and read again by the next one, so a lost executor costs
at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.llm import exact_dedup, ngram_join, packing, queries, source_mixing, toxicity
from rinkframe.operators.graph import materialize
from rinkframe.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < queries.TOXIC_FROM).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return exact_dedup.exact_duplicates(docs).where("kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates: five-word
    shingles, similarity 0.8.  Single rows go, so others with the same id stay."""
    found = ngram_join.near_duplicates(docs, width=5, percent=80)
    gone = found.where("NOT kept").select(F.col("row_key").alias("_gone"))
    return docs.join(gone, ngram_join.row_hash("doc_id", "text") == gone["_gone"], "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of 1.5 times all words takes them."""
    mix = source_mixing.mix_sources(
        docs, source_mixing.word_count("text"), source_mixing.plain_share("text"), weights=(3, 1, 2), share=1.5)
    return mix.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of up to 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the packed pieces."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
