"""The corpus operators applied to the tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import (
    decontamination,
    html_text,
    importance,
    language,
    near_dedup,
    packing,
    pii,
    quality,
    search,
    sentence_pieces,
    token_store,
    url_rules,
    whitening,
)
from roadlake.llm.storage import new_folder, written
from roadlake.llm.url_rules import Rule
from roadlake.session import checkpoint_root, ship_library

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Stable part number of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-identical texts of every document, and whether it is the one to keep."""
    groups = near_dedup.near_duplicates(table(spark, data_dir, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(base).cast("binary"), 256).alias("base_sha256"),
                        pii.spans_text(F.col("pii")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in every document, with their number of edits."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page address."""
    pages = table(spark, data_dir, "pages")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), url_rules.page_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth one is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth one is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    forms = written(quality.measured(docs.withColumn("held_out", held_out)), "text-forms")
    model = quality.train(forms.where("not held_out"), table(spark, data_dir, "labels"))
    scored = quality.score(forms, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token files."""
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(table(spark, data_dir, "documents"), tokenizer_path(), folder)
    return token_store.read_documents(spark, folder)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by BM25 for every document whose id is divisible by 100."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    queries = docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    return search.search(docs, queries, k=10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, a row each.

    ``deviation`` is null where it exceeds a long; only billions of vectors get there.
    """
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None or not model.explained:
        none = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {none}")
    white = whitening.whiten(vectors, model, "vec_id")
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        F.get(F.lit(model.explained), F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark in their words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, table(spark, data_dir, "benchmark"), percent=10, longest=1, seed=2024)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_documents(docs, tokenizer_path(PIECE_FILE))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
