"""Exact BM25 search over sharded inverted indexes with block-max pruning."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.storage import written

K1, B = 1.2, 0.75
#: Documents of an index shard, of a block with its own score bounds, and queries searched at a time and sent at a time.
SHARD, BLOCK, TOGETHER, QUERIES = 8192, 64, 64, 4096
#: Postings after which a shard is closed however few documents it has.
POSTINGS = 3_000_000
#: A term is common if one in so many documents of a shard has it.
COMMON = 16
#: Share by which sums in single precision may be too low.
_SLACK = 1e-4
_WORD = re.compile(r"\w+")
_SHARD = "ids binary, ends binary, numbers binary, times binary, terms binary, uses binary, docs long, words long"


class Index(NamedTuple):
    """Postings of some documents by document, those of rare terms also by term, and the weights of common terms by block."""

    ids: np.ndarray
    terms: np.ndarray
    first: np.ndarray  # per document, and the end
    numbers: np.ndarray
    weights: np.ndarray
    rare_first: np.ndarray  # per term, and the end
    rare_docs: np.ndarray
    rare_weights: np.ndarray
    column: np.ndarray  # per term; -1 if it is rare
    common: np.ndarray  # block, column, document
    highest: np.ndarray  # column, block


class Questions(NamedTuple):
    """Ids of some queries and their terms, ascending for each, with the weights."""

    ids: list
    first: np.ndarray  # per query, and the end
    terms: np.ndarray
    weights: np.ndarray


def terms_of(text: str | None) -> Counter[int]:
    """Hashed lower-case words of a text with their counts."""
    words = Counter(_WORD.findall((text or "").lower()))
    return Counter({_hashed(word): n for word, n in words.items()})


def _hashed(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


class Shard:
    """Word counts of documents, collected for one row of the written index."""

    def __init__(self) -> None:
        self.ids, self.sizes, self.numbers, self.times, self.postings = [], [], [], [], 0
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__

    def add(self, doc_id: int, text: str | None) -> None:
        counts = Counter(_WORD.findall((text or "").lower()))
        self.ids.append(doc_id)
        self.sizes.append(len(counts))
        self.numbers.append(np.fromiter(map(self.known.__getitem__, counts), np.int32, len(counts)))
        self.times.append(np.fromiter(counts.values(), np.int32, len(counts)))
        self.postings += len(counts)

    def full(self) -> bool:
        return len(self.ids) >= SHARD or self.postings >= POSTINGS

    def row(self) -> dict:
        """The postings by document and ascending term, and how many documents have each term."""
        hashes = np.fromiter(map(_hashed, self.known), np.int64, len(self.known))
        terms, place = np.unique(hashes, return_inverse=True)
        numbers, times = place[np.concatenate(self.numbers)], np.concatenate(self.times)
        order = np.argsort(np.repeat(np.arange(len(self.ids)), self.sizes) * len(terms) + numbers)
        numbers = numbers[order].astype(np.int32)
        return {"ids": np.array(self.ids, np.int64).tobytes(), "ends": np.cumsum(self.sizes, dtype=np.int64).tobytes(),
                "numbers": numbers.tobytes(), "times": times[order].tobytes(), "terms": terms.tobytes(),
                "uses": np.bincount(numbers, minlength=len(terms)).tobytes(), "docs": len(self.ids), "words": int(times.sum())}


def open_index(ids: bytes, ends: bytes, numbers: bytes, times: bytes, terms: bytes, uses: bytes, mean_length: float) -> Index:
    """The index of a written shard; weights hold everything of BM25 but the global term rarity."""
    ids, first, uses = np.frombuffer(ids, np.int64), np.append(0, np.frombuffer(ends, np.int64)), np.frombuffer(uses, np.int64)
    numbers, n = np.frombuffer(numbers, np.int32), np.frombuffer(times, np.int32).astype(float)
    docs = np.repeat(np.arange(len(ids)), np.diff(first))
    lengths = np.bincount(docs, n, minlength=len(ids))
    weights = n * (K1 + 1) / (n + K1 * (1 - B + B * lengths / max(mean_length, 1e-9))[docs])

    often = uses * COMMON >= len(ids)
    column = np.where(often, np.cumsum(often) - 1, -1)
    at, blocks = column[numbers], -(-len(ids) // BLOCK)
    common = np.zeros((blocks, int(often.sum()), BLOCK), np.float32)
    use = at >= 0
    common[docs[use] // BLOCK, at[use], docs[use] % BLOCK] = weights[use]

    rare = np.flatnonzero(~use)
    rare = rare[np.argsort(numbers[rare], kind="stable")]
    return Index(ids, np.frombuffer(terms, np.int64), first, numbers, weights, np.append(0, np.cumsum(np.where(often, 0, uses))),
                 docs[rare], weights[rare], column, common, common.max(2).T.copy())


def build_index(ids: list, texts: list[str | None], mean_length: float) -> Index:
    """Index some documents."""
    shard = Shard()
    for doc_id, text in zip(ids, texts, strict=True):
        shard.add(doc_id, text)
    row = shard.row()
    return open_index(*(row[name] for name in ("ids", "ends", "numbers", "times", "terms", "uses")), mean_length)


def _expand(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _reached(scores: np.ndarray, k: int) -> np.ndarray:
    """Per query, a score that ``k`` documents reach, from ``scores`` by query, block and document."""
    parts = scores.max(2) if scores.shape[1] >= 4 * k else scores.reshape(len(scores), -1)
    found = np.partition(parts, -k, axis=1)[:, -k] if parts.shape[1] >= k else np.zeros(len(scores))
    return found[:, None] * (1 - _SLACK)


def best_documents(index: Index, asked: Questions, k: int, known: np.ndarray | None = None) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For every query with an answer, its number and its best ``k`` documents of a shard as ``(score, id)``, ties by id.

    Documents below the score ``known`` for a query may be left out.

    Many queries are searched at once. The rare terms are added up from their
    postings, which gives scores that ``k`` documents reach at least. Blocks
    whose bound is lower are left out. In the others a product of matrices adds
    the common terms of all queries. Documents that may be among the best are
    scored again in double precision from all their own terms, so that equal
    texts have equal scores in every shard.
    """
    if not len(index.terms):
        return
    blocks, columns, _ = index.common.shape
    weight_of = np.zeros(len(index.terms))
    for start in range(0, len(asked.ids), TOGETHER):
        first = asked.first[start : start + TOGETHER + 1]
        n, terms = len(first) - 1, asked.terms[first[0] : first[-1]]
        at = np.minimum(np.searchsorted(index.terms, terms), len(index.terms) - 1)
        hit = index.terms[at] == terms
        at, factor, query = at[hit], asked.weights[first[0] : first[-1]][hit], np.repeat(np.arange(n), np.diff(first))[hit]

        common = index.column[at] >= 0
        wanted = np.zeros((n, columns), np.float32)
        wanted[query[common], index.column[at[common]]] = factor[common]
        rare, edges = np.flatnonzero(~common), np.searchsorted(query[~common], np.arange(n + 1))
        scores = np.empty((n, blocks, BLOCK))
        for number in range(n):
            mine = rare[edges[number] : edges[number + 1]]
            starts, ends = index.rare_first[at[mine]], index.rare_first[at[mine] + 1]
            postings = _expand(starts, ends)
            scores[number].flat = np.bincount(index.rare_docs[postings], index.rare_weights[postings] * np.repeat(factor[mine], ends - starts),
                                              minlength=blocks * BLOCK)
        floor = 0 if known is None else known[start : start + n, None] * (1 - _SLACK)
        open_blocks = scores.max(2) + wanted @ index.highest >= np.maximum(_reached(scores, k), floor)
        for block in np.flatnonzero(open_blocks.any(0)):
            rows = slice(None) if open_blocks[:, block].all() else np.flatnonzero(open_blocks[:, block])
            scores[rows, block] += wanted[rows] @ index.common[block]

        least, scores = np.maximum(_reached(scores, k), floor), scores.reshape(n, -1)
        rows, docs = np.nonzero((scores > 0) & (scores >= least))
        row_edges, term_edges = np.searchsorted(rows, np.arange(n + 1)), np.searchsorted(query, np.arange(n + 1))
        for number in np.unique(rows):
            mine, used = docs[row_edges[number] : row_edges[number + 1]], slice(term_edges[number], term_edges[number + 1])
            weight_of[at[used]] = factor[used]
            parts = map(slice, index.first[mine].tolist(), index.first[mine + 1].tolist())
            exact = np.array([(index.weights[part] * weight_of[index.numbers[part]]).sum() for part in parts])
            weight_of[at[used]] = 0
            best = np.lexsort((index.ids[mine], -exact))[:k]
            yield start + int(number), list(zip(exact[best].tolist(), index.ids[mine[best]].tolist(), strict=True))


def top_k(index: Index, terms: np.ndarray, rarity: np.ndarray, k: int) -> list[tuple[float, int]]:
    """:func:`best_documents` for one query with ascending ``terms``."""
    return next((found for _, found in best_documents(index, Questions([0], np.array([0, len(terms)]), terms, rarity), k)), [])


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard = Shard()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
            shard.add(doc_id, text)
            if shard.full():
                yield pd.DataFrame([shard.row()])
                shard = Shard()
    if shard.ids:
        yield pd.DataFrame([shard.row()])


def _uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for terms, uses in zip(batch["terms"], batch["uses"], strict=True):
            yield pd.DataFrame({"term": np.frombuffer(terms, np.int64), "n": np.frombuffer(uses, np.int64)})


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(q, term, n) for q, text in zip(batch["query_id"], batch["text"], strict=True)
                for term, n in terms_of(text).items()]
        yield pd.DataFrame(rows, columns=["query_id", "term", "times"])


def _questions(rows: list) -> Questions:
    found = []
    for row in rows:
        terms, place = np.unique(np.array([t["term"] for t in row["terms"]], np.int64), return_inverse=True)
        found.append((terms, np.bincount(place, [t["weight"] for t in row["terms"]])))
    terms, weights = zip(*found, strict=True)
    return Questions([row["query_id"] for row in rows], np.cumsum([0, *map(len, terms)]), np.concatenate(terms), np.concatenate(weights))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``query_id, rank, doc_id, score``: the exact best ``k`` documents of every query.

    ``docs(doc_id, text)`` are cut into shards as they are read, and the index
    of each is written once; each shard answers ``queries(query_id, text)``
    with statistics of all documents, and the answers are merged. Documents
    without a common word are no answers; null ids are left out and repeated
    rows answer once each. Equal scores are ordered by ``doc_id``. The queries
    are the stated set and are sent to the shards in blocks.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    shards = written(docs.mapInPandas(_shards, _SHARD), "search-index")
    stats = written(shards.select("terms", "uses").mapInPandas(_uses, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")), "terms")
    count, words = shards.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    mean = words / max(count, 1)
    rarity = F.log(1 + (F.lit(count) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = queries.where("query_id is not null").select("query_id", "text").mapInPandas(
        _query_terms, "query_id long, term long, times long").join(stats, "term")
    asked = written(asked.groupBy("query_id").agg(
        F.collect_list(F.struct("term", (F.col("times") * rarity).alias("weight"))).alias("terms")), "queries")

    def answers(rows: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(_questions(rows))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # The best of all shards of a task; the next shard only has to look for better ones.
            asked: Questions = shared.value
            best, known = {}, np.zeros(len(asked.ids))
            for batch in batches:
                for shard in batch.itertuples(index=False):
                    for query, found in best_documents(open_index(*shard, mean), asked, k, known):
                        best[query] = sorted(best.get(query, []) + found, key=lambda r: (-r[0], r[1]))[:k]
                        if len(best[query]) == k:
                            known[query] = best[query][-1][0]
            rows = [(asked.ids[query], d, s) for query, found in best.items() for s, d in found]
            yield pd.DataFrame(rows, columns=["query_id", "doc_id", "score"])

        return shards.select("ids", "ends", "numbers", "times", "terms", "uses").mapInPandas(
            run, "query_id long, doc_id long, score double")

    found = spark.createDataFrame([], "query_id long, doc_id long, score double")
    block = []
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == QUERIES:
            found, block = found.union(answers(block)), []
    if block:
        found = found.union(answers(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")
