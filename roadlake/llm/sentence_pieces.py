"""SentencePiece ids of texts by a prefix table, and the texts that ids stand for.

A merge-type (BPE) vocabulary gives every prefix of a text one encoding, so the
prefix has one last piece. An automaton lists the pieces that end at each
character; the last one is the piece that may follow the last piece before it.
Two pieces may follow each other if merging their joined characters yields
just these two. The ids are read off the table from its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from roadlake.llm.batches import text_slices

#: Words and pairs of pieces that are remembered between texts; a full memory is emptied.
KNOWN = 500_000
_LONGEST_KNOWN = 48
_SPACE = "▁"


class SentencePieces:
    """A BPE model with byte fallback and without pieces defined by its user."""

    def __init__(self, model_path: str):
        self.library = library = SentencePieceProcessor(model_file=model_path)
        count = range(library.get_piece_size())
        if not any(map(library.is_byte, count)):
            raise ValueError(f"{model_path} has no byte pieces")
        special = (library.is_byte, library.is_control, library.is_unknown, library.is_unused)
        self.ids = {library.id_to_piece(i): i for i in count if not any(kind(i) for kind in special)}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # If no piece holds a space after another character, such places are borders of pieces in every text.
        joined = any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in self.ids)
        self.words = re.compile(r"(?s).+" if joined else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """A short text's pieces: the neighbours with the best joint score are merged first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joint = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(joint)
            if best == -float("inf"):
                break
            at = joint.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can stand behind ``before``; the empty string is the start of a word."""
        pair = (before, piece)
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) >= KNOWN:
                self.pairs.clear()
            fits = self.pairs[pair] = self.merged(before + piece) == [p for p in pair if p]
        return fits

    def word_ids(self, word: str) -> list[int]:
        """Ids of a part of a text that no piece crosses; its length may be anything."""
        last = [""] * (len(word) + 1)  # stays empty behind a character without a piece
        for end, piece in self.matches.iter(word):
            if not last[end + 1] and self.may_follow(last[end + 1 - len(piece)], piece):
                last[end + 1] = piece
        ids, end = [], len(word)
        while end:
            if last[end]:
                ids.append(self.ids[last[end]])
                end -= len(last[end])
            else:
                end -= 1
                ids.extend(self.byte_ids[byte] for byte in reversed(word[end].encode()))
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text with the end id; a null text is empty."""
        ids: list[int] = []
        for word in self.words.findall(self.library.normalize(text or "")):
            found = self.known.get(word)
            if found is None:
                found = self.word_ids(word)
                if len(word) <= _LONGEST_KNOWN:
                    if len(self.known) >= KNOWN:
                        self.known.clear()
                    self.known[word] = found
            ids += found
        ids.append(self.library.eos_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def load(model_path: str) -> SentencePieces:
    return SentencePieces(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` with the end id, and ``decoded``, the text that the ids give back, of ``docs(doc_id, text)``.

    A row per document, repeated ones included; null and empty texts are the
    end id alone. Other columns are left out.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for rows in text_slices(batches, "text"):
            ids = [model.encode(text) for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(model.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
