"""Packing of token sequences into training windows by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from operator import add

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tokens import checksum, encode

#: Ends of documents packed together. More save padding, fewer save memory and time.
GROUP = 2048
PIECES = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def difference(sizes: list[int], bins: int) -> list[list[int]]:
    """Split item numbers over ``bins`` with nearly equal sums.

    Each item starts as a partition with one filled bin. The two partitions
    with the largest spread are merged, the fullest bins of one with the
    emptiest of the other, until one is left.
    """
    # A partition is kept as its filled bins, lightest first.
    heap = [(-size, item, [size], [(item,)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, loads, held = heapq.heappop(heap)
        _, _, other, other_held = heapq.heappop(heap)
        shared = len(loads) + len(other) - bins
        if shared <= 0 and len(other) == 1:
            at = bisect_left(loads, other[0])
            loads.insert(at, other[0])
            held.insert(at, other_held[0])
        else:
            shared = max(shared, 0)
            other, other_held = other[::-1], other_held[::-1]
            alone = len(other) - shared
            loads = other[:alone] + list(map(add, loads[:shared], other[alone:])) + loads[shared:]
            held = other_held[:alone] + list(zip(held[:shared], other_held[alone:], strict=True)) + held[shared:]
            order = sorted(range(len(loads)), key=loads.__getitem__)
            loads, held = [loads[i] for i in order], [held[i] for i in order]
        lightest = loads[0] if len(loads) == bins else 0
        heapq.heappush(heap, (lightest - loads[-1], serial, loads, held))
        serial += 1
    if not heap:
        return []
    held = heap[0][3]
    return [[] for _ in range(bins - len(held))] + [_flat(h) for h in held]


def _flat(held: tuple) -> list[int]:
    items, stack = [], [held]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            stack.extend(part)
        else:
            items.append(part)
    return items


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(item, start, length)`` that hold all items with the fewest windows.

    Differencing gives near-equal windows. What exceeds the capacity of one is
    cut off and moves into the free room of others; the window count follows
    from the sum, so there is always enough.
    """
    count = -(-sum(sizes) // capacity)
    windows, spare = [], []
    for items in difference(sizes, count):
        window, room = [], capacity
        for item in sorted(items, key=lambda i: (-sizes[i], i)):
            taken = min(room, sizes[item])
            if taken:
                window.append((item, 0, taken))
            if taken < sizes[item]:
                spare.append((item, taken, sizes[item] - taken))
            room -= taken
        windows.append((room, window))
    for room, window in sorted(windows, key=lambda w: -w[0]):
        while room and spare:
            item, start, length = spare.pop()
            taken = min(room, length)
            window.append((item, start, taken))
            if taken < length:
                spare.append((item, start + taken, length - taken))
            room -= taken
    return [window for _, window in windows if window]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """Cut and pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` in its document, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` there. A null
    or empty text is one end id. Repeated rows are packed once each.

    Full windows of a document are sequences of their own; its end joins a
    group of other ends. A task packs its groups as it reads, without a
    shuffle and with the tokens of one group in memory; each group leaves less
    than one window of padding.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 33
        rows, ends = [], []

        def pack_ends() -> None:
            nonlocal sequence
            for window in fill_windows([len(ids) for _, _, _, ids in ends], capacity):
                offset = 0
                for item, start, length in window:
                    doc_id, total, before, ids = ends[item]
                    rows.append((doc_id, before + start, length, checksum(ids[start : start + length]), total,
                                 sequence, offset))
                    offset += length
                sequence += 1
            ends.clear()

        def table() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return out

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode(tokenizer_path, batch["text"]), strict=True):
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, capacity, checksum(ids[start : start + capacity]), len(ids), sequence, 0))
                    sequence += 1
                if full < len(ids):
                    ends.append((doc_id, len(ids), full, ids[full:].copy()))
                if len(ends) == GROUP:
                    pack_ends()
            yield table()
        pack_ends()
        yield table()

    # pandas turns longs beside a null into doubles, so ids travel as text.
    named = docs.select(F.col("doc_id").cast("string"), "text")
    return named.mapInPandas(run, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))
