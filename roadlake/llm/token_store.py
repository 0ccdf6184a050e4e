"""Token ids on disk as directly addressable codes.

A file row holds the ids of some whole documents. Each id is cut into bytes.
The first level keeps the lowest byte of every id, the next one the second
byte of those ids that have one, and so on. A bit per entry tells whether the
id goes on in the next level; the number of set bits before an entry, kept for
every 512 bits, is its place there. Any id is read without decoding others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tokens import checksum, encode

#: Ids after which a row is closed; the last document is always whole.
ROW_IDS = 1 << 18
_RANK_BITS = 512
_ROW = "part int, part_start long, doc_ids array<string>, ends array<long>, levels array<struct<chunks:binary,more:binary,ranks:binary>>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of a sequence of unsigned 32-bit ids, lowest byte first."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.uint64)
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u8")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def read_id(levels: list, at: int) -> int:
    """The id at one position."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][at] << (8 * depth)
        if not level["more"][at >> 3] >> (at & 7) & 1:
            break
        start = at // _RANK_BITS * _RANK_BITS
        before = int.from_bytes(level["more"][start >> 3 : (at >> 3) + 1], "little") & ((1 << (at - start)) - 1)
        at = int(np.frombuffer(level["ranks"], "<u8")[at // _RANK_BITS]) + before.bit_count()
    return value


def decode_levels(levels: list) -> np.ndarray:
    """All ids of a row."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Write the ids of ``docs(doc_id, text)`` in ascending order of ``doc_id`` below ``folder``.

    A null text is one end id. Null ids come first; rows of one id are in the
    order of their texts.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, ends, held = [], [], []

        def row() -> pd.DataFrame:
            nonlocal start
            out = pd.DataFrame({"part": [part], "part_start": [start], "doc_ids": [list(doc_ids)], "ends": [list(ends)],
                                "levels": [encode_levels(np.concatenate(held))]})
            start += ends[-1]
            for values in (doc_ids, ends, held):
                values.clear()
            return out

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode(tokenizer_path, batch["text"]), strict=True):
                held.append(ids)
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(held[-1]))
                if ends[-1] >= ROW_IDS:
                    yield row()
        if held:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # pandas turns longs beside a null into doubles, so ids travel as text.
    ordered.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(run, _ROW).write.parquet(folder)


def read_documents(spark, folder: str) -> DataFrame:
    """Read a token folder back: ``doc_id, start, n_tokens, ids_crc32`` of every document.

    ``start`` counts the ids of all documents before it. One number per
    written partition passes through the driver for it.
    """
    rows = spark.read.parquet(folder)
    sizes = rows.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n")).orderBy("part").toPandas()
    before = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist(), strict=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, ends = decode_levels(row.levels), np.asarray(row.ends, np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": row.doc_ids,
                    "start": starts + row.part_start + before[row.part],
                    "n_tokens": ends - starts,
                    "ids_crc32": [checksum(ids[a:b]) for a, b in zip(starts, ends, strict=True)],
                })

    read = rows.mapInPandas(run, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return read.withColumn("doc_id", F.col("doc_id").cast("long"))
