"""Language of texts, word by word: scripts narrow the candidates, Viterbi labels the spans."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character triples are counted in this many buckets, which bounds the model whatever the corpus.
BUCKETS = 1 << 16
#: Log-odds a span must gain before the language changes between two words.
SWITCH_PENALTY = 8.0
#: A language is a candidate for a script that makes up this share of its letters.
MIN_SCRIPT_SHARE = 0.01
UNKNOWN = "und"
# First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic and
# South-East Asian, Georgian, Hangul Jamo, others, Latin and Greek extensions, others, kana, Han, Hangul, others.
_SCRIPTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x2000,
                     0x3040, 0x3100, 0xAC00, 0xD7B0])
_PREDICTION = "lang_pred string, score double, lang_spans array<struct<lang:string,start:long,end:long>>"


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # (buckets, languages), log probabilities
    scripts: np.ndarray  # (scripts, languages), 0 for candidates and a large penalty for others


@lru_cache(maxsize=1)
def _alphabet() -> np.ndarray:
    """Lower-cased code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _letters(text: str) -> np.ndarray:
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    return _alphabet()[codes]


def _triples(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of letters, and the bucket of the triple around each; word edges count as characters."""
    at = np.flatnonzero(letters)
    mixed = (letters[at - 1] * np.uint64(0x9E3779B97F4A7C15) + letters[at] * np.uint64(0xC2B2AE3D27D4EB4F)
             + letters[at + 1] * np.uint64(0x165667B19E3779F9))
    return at, ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            letters = _letters(text)
            at, triples = _triples(letters)
            scripts = np.searchsorted(_SCRIPTS, letters[at], "right") - 1
            total = totals.setdefault(lang, np.zeros(BUCKETS + len(_SCRIPTS), np.int64))
            total += np.bincount(np.concatenate([triples, scripts + BUCKETS]), minlength=len(total))
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})


def train(docs: DataFrame) -> Model:
    """Count character triples and scripts per language over all of ``docs(text, lang)``.

    Rows with a null text or language teach nothing. The counts are summed by
    Spark; what reaches the driver is bounded by buckets times languages.
    """
    counts = docs.where("text is not null and lang is not null").select("text", "lang").mapInPandas(
        _count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(_SCRIPTS), len(languages)))
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(object))] = counts["n"]
    triples, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    candidate = (share >= MIN_SCRIPT_SHARE) | ~(share >= MIN_SCRIPT_SHARE).any(axis=1, keepdims=True)
    return Model(languages, np.log(triples / triples.sum(axis=0)), np.where(candidate, 0.0, -50.0))


def _path(words: np.ndarray) -> np.ndarray:
    """Best language index of every word: most probable sequence with a price on each switch."""
    best, back = words[0].tolist(), []
    for scores in words[1:].tolist():
        top = max(best)
        source, switched = best.index(top), top - SWITCH_PENALTY
        back.append([i if s >= switched else source for i, s in enumerate(best)])
        best = [(s if s >= switched else switched) + w for s, w in zip(best, scores, strict=True)]
    state = best.index(max(best))
    path = [state]
    for sources in reversed(back):
        state = sources[state]
        path.append(state)
    return np.array(path[::-1])


def label_words(text: str | None, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of letters and language index of every word of a text."""
    letters = _letters(text or "")
    at, triples = _triples(letters)
    if not len(at) or not model.languages:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    scripts = np.searchsorted(_SCRIPTS, letters[at], "right") - 1
    words = np.add.reduceat(model.scores[triples] + model.scripts[scripts], first, axis=0)
    return at[first] - 1, np.diff(first, append=len(at)), _path(words)


def _spans(starts: np.ndarray, sizes: np.ndarray, path: np.ndarray, languages: list[str]) -> list[dict]:
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    return [{"lang": languages[path[i]], "start": int(starts[i]), "end": int(starts[j] + sizes[j])}
            for i, j in zip(first, last, strict=True)]


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter; false for null."""

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(_letters(t or "").any()) for t in texts], dtype=bool)

    return check(text)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred, score, lang_spans`` to ``docs(text, ...)``.

    ``lang_pred`` is the language of most letters, ``score`` its share of
    them, and ``lang_spans`` the runs of words in one language (code points,
    end exclusive). Null texts and texts without a letter get ``und``, 0 and
    no spans, as does every text if the model knows no language. Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for text in texts:
            starts, sizes, path = label_words(text, known)
            if not len(path):
                rows.append((UNKNOWN, 0.0, []))
                continue
            weight = np.bincount(path, weights=sizes, minlength=len(known.languages))
            top = int(weight.argmax())
            rows.append((known.languages[top], float(weight[top] / weight.sum()),
                         _spans(starts, sizes, path, known.languages)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "lang_spans"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_spans", "_language")]
    return docs.select(*kept, predict("text").alias("_language")).select(*kept, "_language.*")
