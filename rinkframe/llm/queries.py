"""The corpus operators over the tables of a folder, with production settings.

Most functions take ``(spark, root)``, read ``<root>/<table>.parquet`` whole
and return one row per document, page or piece; some take a DataFrame instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.llm import (
    bpe_trie, exact_dedup, html_text, line_dedup, lm_scoring, ngram_join, packing, quality_rules, source_mixing, token_files, toxicity,
    whitening, word_runs,
)
from rinkframe.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of up to 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents as read back from token files in the order of their ids."""
    docs = _table(spark, root, "documents")
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    found = token_files.read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_dedup.exact_duplicates(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times all words takes."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "source", source_mixing.word_count("text").alias("n_words"), source_mixing.plain_share("text").alias("plain"))
    mix = source_mixing.mix_sources(docs, F.col("n_words"), F.col("plain"), weights=(3, 1, 2), share=1.5)
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures, likelihood-ratio score and verdict of each document."""
    found = quality_rules.quality_verdicts(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.extract_text(_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


TOXIC_FROM = 0.7


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), usable=~held_out)
    found = toxicity.score_toxicity(docs, model, keep=("doc_id",)).select("row.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of each document, learned from six sevenths of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = lm_scoring.score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"), width=4, percent=85)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which line of which document each line repeats, if any."""
    return line_dedup.repeated_lines(_table(spark, root, "documents"))


def decoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe_trie.encode_documents(_table(spark, root, "documents"), file).withColumn("ids_sha256", F.sha2("ids", 256))
    return bpe_trie.decode_documents(encoded, file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row for each vector (``vec_id, vector``, an array of integers) and component."""
    model = whitening.fit_whitening(vectors, "vector", components=32)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]) if model else F.lit(None).cast("array<double>")
    return whitening.whiten(vectors, "vector", model, keep=("vec_id",)).select(
        "row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else None).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def document_runs(docs: DataFrame) -> DataFrame:
    """The strongest run of each document (``doc_id, text``), and digests of all runs and of the text without repeats.

    The strongest run has the most periods; of equal ones the first, then that of the shortest period."""
    found = word_runs.collapse_runs(docs, keep=("doc_id",))
    best = F.aggregate(F.slice("runs", 2, 1 << 30), F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "row.doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
             F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
