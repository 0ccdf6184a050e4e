"""Token ids of texts from the file of a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

END_ID = 0
#: Words whose ids are kept between texts. A full memory becomes the older one, from which words in use are taken over.
KNOWN_WORDS = 600_000
_LONGEST_KNOWN = 48
_CHARACTERS_AT_ONCE = 1_000_000
# Byte-level tokenizers never join a letter to another kind of character after it, nor anything to white space after it.
_WORD = regex.compile(r"\p{White_Space}*+[^\p{White_Space}\p{L}]*+\p{L}*+")
# They take one space together with what follows it. Only between white space on both sides is a space no border.
_INNER_SPACE = re.compile(r"\s \s")


@lru_cache(maxsize=2)
def load(path: str) -> tuple[Tokenizer, list[str], dict[str, bytes], dict[str, bytes]]:
    """A tokenizer, its special strings, and the ids of known words in a newer and an older memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already share the cores
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()], {}, {}


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]


def _words(text: str) -> list[str]:
    """A text cut where no token crosses: before its spaces if possible, which is fast, else between kinds of characters."""
    if "\0" in text or _INNER_SPACE.search(text):
        return _WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def encode(path: str, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Ids of every whole text followed by the end id, in order; a null text is empty.

    The tokenizer encodes each distinct word, with what stands before it, once,
    and gets the new words of many texts in one call; frequent words then cost
    a lookup. Texts with special strings are encoded in one piece.
    """
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= _CHARACTERS_AT_ONCE:
            yield from _encode_together(path, held)
            held, size = [], 0
    yield from _encode_together(path, held)


def _encode_together(path: str, texts: list[str]) -> Iterator[np.ndarray]:
    tokenizer, special, known, older = load(path)
    parts = [[text] if any(s in text for s in special) else _words(text) for text in texts]
    words = set().union(*parts)
    if len(known) + len(words) > KNOWN_WORDS:
        older.clear()
        older.update(known)
        known.clear()
    new = words.difference(known)
    known.update({word: older[word] for word in new if word in older})
    new = list(new.difference(older))
    known.update(zip(new, _ids(tokenizer, new), strict=True))
    end = struct.pack("<I", END_ID)
    for part in parts:
        yield np.frombuffer(b"".join([*map(known.__getitem__, part), end]), "<u4")
    for word in new:
        if len(word) > _LONGEST_KNOWN:
            del known[word]


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
