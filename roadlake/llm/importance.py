"""Draw documents that look like a target: importance resampling over hashed word runs.

A task interns the word runs of some texts in an open-addressed table: the
XXH64 of a run picks its slot, its bytes are compared before the slot is shared,
and the CRC-32 of every distinct run gives its bucket once. Occurrences keep
their slot numbers, so counts and gains of all of them are array lookups.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.batches import text_slices
from roadlake.llm.storage import written

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_PARTITION = (1 << 33) - 1  # bits of monotonically_increasing_id() that count rows within a partition


def word_runs(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """Number of words of a text, and all its runs of 1 to ``longest`` words. A-Z is lower-cased."""
    words = _WORD.findall((text or "").encode().lower())
    runs = list(words)
    for size in range(2, longest + 1):
        runs += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
    return len(words), runs


def intern_runs(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table of distinct runs: the slot of every occurrence, and each slot's first holder in ``runs`` (-1: free)."""
    texts = np.empty(len(runs), object)
    texts[:] = runs
    keys = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
    last_slot = (1 << (2 * len(runs)).bit_length()) - 1
    holder = np.full(last_slot + 1, -1)
    slots = (keys & np.uint64(last_slot)).astype(np.int64)
    homeless = np.arange(len(runs))
    while len(homeless):
        at = slots[homeless]
        free = holder[at] < 0
        holder[at[free]] = homeless[free]
        found = holder[at]
        same = keys[found] == keys[homeless]
        same[same] = texts[found[same]] == texts[homeless[same]]
        homeless = homeless[~same]
        slots[homeless] = (slots[homeless] + 1) & last_slot
    return slots, holder


def _occurrence_buckets(runs: list[bytes], buckets: int) -> np.ndarray:
    slots, holder = intern_runs(runs)
    bucket = np.zeros(len(holder), np.int64)
    used = np.flatnonzero(holder >= 0)
    bucket[used] = [zlib.crc32(runs[i]) % buckets for i in holder[used]]
    return bucket[slots]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Occurrences in every bucket over all rows of ``texts(text)``; a task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for rows in text_slices(batches, "text"):
            runs = [r for text in rows.column("text").to_pylist() for r in word_runs(text, longest)[1]]
            counts += np.bincount(_occurrence_buckets(runs, buckets), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    sums = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in the source, one added to every count."""
    source_sum, target_sum = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * source_sum / ((s + 1.0) * target_sum) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row: the gains of all its word runs added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = [word_runs(text, longest) for text in rows.column("text").to_pylist()]
            sizes = np.array([len(runs) for _, runs in found], np.int64)
            gained = gains[_occurrence_buckets([r for _, runs in found for r in runs], len(gains))]
            sums, ends = np.concatenate([[0], np.cumsum(gained)]), np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(sizes),
                 pa.array(sums[ends] - sums[ends - sizes])],
                ["doc_id", "n_words", "n_features", "weight"])

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight"))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of ``docs(doc_id, text)`` without replacement, preferring texts that look like ``target(text)``.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, the latter null where the row isn't drawn. Rows with fewer than
    ``least_words`` words aren't drawn and don't count for the size of the draw.
    Equal scores are drawn by ascending id, null ids last, and copies of a row
    each on their own. Null and empty texts weigh 0.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = weigh(docs, gains, longest).withColumns({
        "score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed),
        "short": F.col("n_words") < least_words,
        "row": F.monotonically_increasing_id(),
    })
    # Sorted over many tasks; a row's place is the number of rows in earlier partitions plus its place in its own.
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    ordered = written(scored, "weights").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(ordered.withColumn("place", F.monotonically_increasing_id()), "order")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long")).collect()
    before, total = [], 0
    for size in sorted(sizes, key=lambda s: s["part"]):
        before.append((size["part"], total))
        total += size["n"]
    draw = percent * sum(size["long"] for size in sizes) // 100
    starts = F.broadcast(docs.sparkSession.createDataFrame(before, "part int, start long"))  # a row per partition
    rank = F.col("start") + F.col("place").bitwiseAND(_IN_PARTITION) + 1
    return placed.join(starts, part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(~F.col("short") & (rank <= draw), rank).alias("rank"))
