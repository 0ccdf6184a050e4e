"""Benchmark passages in documents, found up to a number of character edits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for every so many characters of an item.
CHARS_PER_EDIT = 24
#: Characters compared exactly before a candidate is verified; no piece is shorter.
SEED = 16
#: Items searched at a time, which bounds what a task holds.
BLOCK = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Seeds(NamedTuple):
    """Sorted hashes of piece starts, with the item and the position there of each."""

    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    texts: list[str]
    ids: list[int]


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def budget(length: int) -> int:
    """Edits allowed in an item, so that one of budget + 1 pieces is intact and long enough to look up."""
    return max(0, min(length // CHARS_PER_EDIT, length // SEED - 1))


def _windows(text: str) -> np.ndarray:
    """Hash of every run of SEED characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    count = max(0, len(codes) - SEED + 1)
    total = np.zeros(count, np.uint64)
    for i in range(SEED):
        total = total * _BASE + codes[i : i + count]
    return total ^ (total >> np.uint64(31))


def seeds_of(items: list[tuple[int, str]]) -> Seeds:
    hashes, numbers, offsets, texts, ids = [], [], [], [], []
    for item_id, raw in items:
        text = normalised(raw)
        if len(text) < SEED:
            continue
        pieces = budget(len(text)) + 1
        starts = np.array([len(text) * i // pieces for i in range(pieces)])
        starts = np.minimum(starts, len(text) - SEED)
        hashes.append(_windows(text)[starts])
        numbers.append(np.full(pieces, len(texts)))
        offsets.append(starts)
        texts.append(text)
        ids.append(item_id)
    if not texts:
        return Seeds(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), [], [])
    joined = np.concatenate(hashes)
    order = np.argsort(joined, kind="stable")
    return Seeds(joined[order], np.concatenate(numbers)[order], np.concatenate(offsets)[order], texts, ids)


def edit_distance_within(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and the end of that part (Myers, bit-parallel)."""
    size = len(item)
    mask, high = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    up, down, distance = mask, 0, size
    best, end = size, 0
    for j, char in enumerate(text, 1):
        equal = places.get(char, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & mask
        plus, minus = down | (~(diagonal | up) & mask), up & diagonal
        distance += bool(plus & high) - bool(minus & high)
        if distance < best:
            best, end = distance, j
        plus, minus = (plus << 1) & mask, (minus << 1) & mask
        vertical = equal | down
        up, down = minus | (~(vertical | plus) & mask), plus & vertical
    return best, end


def find_items(text: str | None, seeds: Seeds) -> list[tuple[int, int]]:
    """``(item id, edits)`` of every item that occurs in a text within its error budget."""
    clean = normalised(text)
    windows = _windows(clean)
    if not len(windows) or not len(seeds.hashes):
        return []
    first = np.searchsorted(seeds.hashes, windows, "left")
    hits = np.flatnonzero(seeds.hashes[np.minimum(first, len(seeds.hashes) - 1)] == windows)
    places: dict[int, set[int]] = defaultdict(set)
    for at in hits:
        for k in range(first[at], np.searchsorted(seeds.hashes, windows[at], "right")):
            places[int(seeds.items[k])].add(int(at - seeds.offsets[k]))
    found = []
    for number, starts in places.items():
        item = seeds.texts[number]
        allowed, covered = budget(len(item)), None
        best = allowed + 1
        for start in sorted(starts):
            if covered is not None and start == covered:
                continue
            covered = start
            part = clean[max(0, start - allowed) : start + len(item) + allowed]
            best = min(best, edit_distance_within(item, part)[0])
            if not best:
                break
        if best <= allowed:
            found.append((seeds.ids[number], best))
    return sorted(found)


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``benchmark_items``, an array of ``item_id, edits``, to ``docs(text, ...)``.

    An item of ``items(item_id, text)`` counts when it occurs in the document
    with at most one edit per 24 characters, letter case and white space
    aside. An item is cut into one piece more than that; at least one piece is
    then intact and found by its hash. Items under 16 characters are too
    common to identify and match nothing, as do null texts. Repeated items are
    searched once. The items are the stated query set: they are searched in
    blocks, each against all documents.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "benchmark_items"]
    found = docs.select(*columns, F.array().cast("array<struct<item_id:long,edits:int>>").alias("benchmark_items"))
    block: list[tuple[int, str]] = []

    def search(table: DataFrame, part: list[tuple[int, str]]) -> DataFrame:
        seeds = spark.sparkContext.broadcast(seeds_of(part))

        @F.pandas_udf("array<struct<item_id:long,edits:int>>")
        def overlap(texts: pd.Series) -> pd.Series:
            return pd.Series([[{"item_id": i, "edits": e} for i, e in find_items(t, seeds.value)] for t in texts],
                             dtype=object)

        return table.withColumn("benchmark_items", F.concat("benchmark_items", overlap("text")))

    rows: Iterator = items.where("item_id is not null and text is not null").groupBy("item_id", "text").count(
    ).toLocalIterator()
    for row in rows:
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK:
            found, block = search(found, block), []
    return search(found, block) if block else found
