"""Groups of near-identical texts by MinHash with tensored banding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.components import connected_components
from roadlake.llm.storage import written

SIMILARITY_PCT = 80
#: Two collections of 7 codes of 2 minimum hashes each give 49 tables from 28 hashes. A pair of
#: similarity 0.8 shares no table with a probability of 0.0016.
CODES = 7
#: Nodes of a bucket up to which all pairs across its components are compared.
CROWDED = 16
_RNG = np.random.default_rng(20240607)
_FACTORS = _RNG.integers(1, 2**63, size=4 * CODES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RNG.integers(0, 2**63, size=4 * CODES, dtype=np.uint64)

_SIGNATURE = "text_hash long, n_shingles long, node long, codes array<long>"


def shingles(text: str | None, width: int = 2) -> frozenset[bytes]:
    """Distinct runs of ``width`` neighbouring words, A-Z lower-cased; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return frozenset([b" ".join(words)] if words else [])
    return frozenset(map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)))


def _signature(text: str | None, width: int) -> tuple[int, int | None, list[int] | None]:
    """Set size, a hash of the whole set, and the codes of both collections."""
    found = shingles(text, width)
    if not found:
        return 0, None, None
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    hashes.sort()
    lowest = np.array([(hashes * f + o).min() for f, o in zip(_FACTORS, _OFFSETS, strict=True)])
    codes = [xxhash.xxh3_64_intdigest(lowest[i : i + 2].tobytes()) for i in range(0, 4 * CODES, 2)]
    node = xxhash.xxh3_64_intdigest(hashes.tobytes())
    return len(found), node, np.array(codes, np.uint64).view(np.int64).tolist()


def _sign(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        signatures = [_signature(text, width) for text in batch["text"]]
        sizes, nodes, codes = zip(*signatures, strict=True) if signatures else ((), (), ())
        nodes = [None if n is None else n - 2**64 if n >= 2**63 else n for n in nodes]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": sizes,
                            "node": pd.array(nodes, "Int64"), "codes": codes})


def _similar(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    known = lru_cache(maxsize=64)(partial(shingles, width=width))
    for batch in batches:
        keep = []
        for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
            one, two = known(a), known(b)
            common = len(one & two)
            keep.append(100 * common >= SIMILARITY_PCT * (len(one) + len(two) - common))
        yield batch.loc[keep, ["a", "b"]]


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInPandas(partial(_similar, width=width), "a long, b long")


def _pairs(a: str, b: str, size_a: str, size_b: str):
    """Conditions of a possible link: different sets whose sizes allow the similarity."""
    small, large = F.least(size_a, size_b), F.greatest(size_a, size_b)
    return (F.col(a) != F.col(b)) & (100 * small >= SIMILARITY_PCT * large)


def _across(placed: DataFrame) -> DataFrame:
    """Possible links ``a, b`` between nodes of one bucket that are in different components."""
    parts = placed.select("bucket", "component").distinct()
    pairs = parts.withColumnRenamed("component", "component_a").join(
        parts.withColumnRenamed("component", "component_b"), "bucket").where("component_a < component_b")
    one = placed.select("bucket", F.col("component").alias("component_a"), F.col("node").alias("a"), F.col("n").alias("n_a"))
    two = placed.select("bucket", F.col("component").alias("component_b"), F.col("node").alias("b"), F.col("n").alias("n_b"))
    found = pairs.join(one, ["bucket", "component_a"]).join(two, ["bucket", "component_b"])
    return found.where(_pairs("a", "b", "n_a", "n_b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _shingle_rows(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for node, text in zip(batch["node"], batch["text"], strict=True):
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles(text, width)), np.uint64).view(np.int64)
            yield pd.DataFrame({"node": node, "bucket": hashes})


def _rare_parts(crowd: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The rarest shingles of every node of ``crowd(node, n, component)`` as its buckets.

    Of two sets that are similar enough, each has a shingle of the other among
    its ``n - ceil(0.8 n) + 1`` rarest ones, so no link is lost. What many
    texts have in common is not rare and brings none of them together.
    """
    rows = texts.join(crowd.select("node"), "node", "left_semi").mapInPandas(
        partial(_shingle_rows, width=width), "node long, bucket long")
    rows = written(rows, "crowd-shingles")
    ranked = rows.join(rows.groupBy("bucket").agg(F.count("*").alias("uses")), "bucket").withColumn(
        "rank", F.row_number().over(Window.partitionBy("node").orderBy("uses", "bucket")))
    rarest = F.col("n") - F.ceil(F.col("n") * SIMILARITY_PCT / 100) + 1
    return ranked.join(crowd, "node").where((F.col("uses") > 1) & (F.col("rank") <= rarest)).select(
        "bucket", "node", "n", "component")


def near_duplicates(docs: DataFrame, width: int = 2) -> DataFrame:
    """Return ``doc_id, text_hash, n_shingles, component, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of 0.8 or more, confirmed on the full sets. ``component_id`` is the smallest
    ``doc_id`` reachable over links; ``kept`` marks the document that has it.
    Null, empty and wordless texts have no shingles and stay on their own.
    Rows with a null ``doc_id`` never name a component and are not kept,
    unless nothing else is in it; repeated rows share a component.
    ``component`` tells components apart even where ids are null or shared; it
    is null for texts without shingles. ``text_hash`` is Spark's xxhash64.

    Texts with equal sets are one node. Every node first meets the smallest
    node of each of its buckets. Only buckets that still span several
    components are looked at again, and only for pairs across components, so
    a large group of copies costs one comparison a copy. The nodes of a
    crowded bucket are compared only if they share a rare shingle.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    # pandas turns longs beside a null into doubles, so ids travel as text.
    named = keyed.withColumn("doc_id", F.col("doc_id").cast("string"))
    signed = named.mapInPandas(partial(_sign, width=width), f"doc_id string, {_SIGNATURE}")
    signed = written(signed.withColumn("doc_id", F.col("doc_id").cast("long")), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("n_shingles", "text_hash", "doc_id", "codes")).alias("first")
    ).select("node", "first.*")
    nodes = written(nodes, "signature-nodes")

    left, right = F.slice("codes", 1, CODES), F.slice("codes", CODES + 1, CODES)
    table_keys = F.flatten(F.transform(left, lambda x, i: F.transform(right, lambda y, j: F.xxhash64(i, j, x, y))))
    entries = nodes.select("node", F.col("n_shingles").cast("int").alias("n"), F.explode(table_keys).alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.min(F.struct("node", "n")).alias("hub"), F.max("node").alias("last")
    ).where("hub.node < last").select("bucket", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n"))
    members = written(entries.join(hubs, "bucket"), "buckets")

    wanted = members.select("node").distinct().join(nodes, "node").select("node", "doc_id", "text_hash")
    texts = written(
        keyed.withColumnRenamed("doc_id", "_id").join(
            wanted, (F.col("_id").eqNullSafe(F.col("doc_id"))) & (keyed["text_hash"] == wanted["text_hash"])
        ).select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )
    stars = members.where(_pairs("node", "hub", "n", "hub_n")).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    links = written(_confirmed(stars.distinct(), texts, width), "links")
    groups = connected_components(links)

    placed = members.join(groups, "node", "left").select(
        "bucket", "node", "n", F.coalesce("component", "node").alias("component"))
    spans = placed.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("size"))
    placed = written(placed.join(spans.where("lo < hi").select("bucket", "size"), "bucket"), "open-buckets")
    crowd = placed.where(F.col("size") > CROWDED).select("node", "n", "component").distinct()
    rest = _across(placed.where(F.col("size") <= CROWDED)).union(_across(_rare_parts(crowd, texts, width))).distinct()
    more = written(_confirmed(rest, texts, width), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    smallest = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("low"))
    placed = smallest.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    labels = placed.join(lowest, "component").select("node", "component", "component_id")
    return signed.join(labels, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", "component",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
