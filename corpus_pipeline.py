"""From raw documents to packed training sequences.

Each stage reads what the one before kept and is written as Parquet, so a
stopped run loses one stage at most. All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import decontamination, jobs, language, near_dedup, packing, pii
from roadlake.llm.storage import written
from roadlake.session import ship_library


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with the other columns in one, so that a stage's own columns can't clash with them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("set_aside"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(c if c in ("doc_id", "text") else F.col("set_aside").getField(c).alias(c) for c in columns))


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts included: they have no language."""
    ship_library(spark)
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    return _restored(language.identify(_set_aside(docs), model).where(F.size("lang_spans") > 0), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-identical texts, that with the smallest id, and all rows without words.

    Ids may be null or shared by different texts, so a row is found by its id and its text.
    """
    ship_library(spark)
    groups = near_dedup.near_duplicates(docs, width=5).where("component is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("component").agg(first).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    worded = docs.where(has_words).withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    chosen = worded.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return chosen.select(docs.columns).union(docs.where(~has_words))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also with small edits."""
    found = decontamination.benchmark_overlap(_set_aside(docs), jobs.table(spark, sf_dir, "benchmark"))
    return _restored(found.where(F.size("benchmark_items") == 0), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and bring ``n_chars`` up to date."""
    cleaned = _restored(pii.redact(pii.find_personal_data(_set_aside(docs))), docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the remaining documents into sequences of 1024 tokens."""
    ship_library(spark)
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
