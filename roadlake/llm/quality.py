"""Text quality by positive-unlabelled learning with a non-negative risk."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many texts labelled 1 and so many with other labels are used, lowest hash of the id first.
SAMPLE = 20_000
_BINS = 8
_RIDGE = 1e-3
#: Fitting ends when a step can lower the risk by no more than this.
_PRECISION = 1e-7
_FEATURES = 16


class Model(NamedTuple):
    edges: np.ndarray  # (features, bins - 1)
    weights: np.ndarray  # one per bin of every feature, and a constant


def features(text: str | None) -> list[float]:
    """Shares and averages that describe the form of a text, whatever its language or length."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, w, k = max(len(text), 1), max(len(words), 1), max(len(lines), 1)
    chars = Counter(text)
    letters = sum(c for char, c in chars.items() if char.isalpha())
    upper = sum(c for char, c in chars.items() if char.isupper())
    marks = {char: c for char, c in chars.items() if not (char.isalnum() or char.isspace() or char == "_")}
    plain = sum(marks.get(c, 0) for c in ".,;:'\"-?")
    pairs = Counter(zip(words, words[1:], strict=False))
    return [
        letters / n, upper / max(letters, 1), sum(c for char, c in chars.items() if char.isdigit()) / n, plain / w,
        (sum(marks.values()) - plain) / w, max((c for m, c in marks.items() if m not in ".,"), default=0) / w,
        sum(map(len, words)) / w, len(set(words)) / w**0.8, len(set(lines)) / k, w / k,
        sum(line.rstrip()[-1:] in ".!?" for line in lines) / k,
        max(pairs.values(), default=0) / w, sum(c for c in pairs.values() if c > 1) / w,
        max(Counter(words).values(), default=0) / w, np.log1p(w), sum(len(x) == 1 for x in words) / w,
    ]


def _binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One indicator per bin of every feature, and a constant."""
    out = np.zeros((len(rows), edges.shape[0] * _BINS + 1))
    out[:, -1] = 1
    for i, limits in enumerate(edges):
        out[np.arange(len(rows)), i * _BINS + np.searchsorted(limits, rows[:, i])] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Loss(NamedTuple):
    """Mean logistic loss of calling texts negative, with its first and second derivatives."""

    value: float
    slope: np.ndarray
    curve: np.ndarray


def _loss(rows: np.ndarray, weights: np.ndarray) -> Loss:
    odds = rows @ weights
    share = _sigmoid(odds)
    return Loss(np.logaddexp(0, odds).sum(), rows.T @ share, (rows * (share * (1 - share))[:, None]).T @ rows)


def _mean_loss(forms: DataFrame, count: int, model: Model) -> Loss:
    """The loss over all rows of ``forms(form)``, summed by Spark."""
    size = len(model.weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, _FEATURES)
            total += np.concatenate([np.ravel(part) for part in _loss(_binned(rows, model.edges), model.weights)])
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "part": total})

    sums = forms.select("form").mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part").alias("part"))
    total = sums.toPandas().sort_values("at")["part"].to_numpy() / count
    return Loss(total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size))


def fit(positive: np.ndarray, forms: DataFrame, prior: float) -> Model:
    """Minimise ``prior * R+(P) + max(0, R-(U) - prior * R-(P))`` for the logistic loss, with a small ridge.

    U are all rows of ``forms(form)``. With this loss the risk is convex, the
    greater of two smooth functions, so a few Newton steps find its minimum;
    each step reads the rows once.
    """
    limits = np.linspace(0, 1, _BINS + 1)[1:-1].tolist()
    found = forms.agg(F.count("*"), *(F.percentile_approx(F.col("form")[i], limits) for i in range(_FEATURES))).first()
    count, edges = found[0], np.array(found[1:], float)
    p = _binned(positive, edges)

    def risk(weights: np.ndarray) -> tuple:
        """The risk, its certain part's slope, the part that may not be negative, and both curves."""
        u, all_p = _mean_loss(forms, count, Model(edges, weights)), _loss(p, weights)
        in_p = Loss(*(prior * x / len(p) for x in all_p))
        middle = prior * p.mean(axis=0)
        certain = in_p.value - middle @ weights + _RIDGE / 2 * weights @ weights
        rest = u.value - in_p.value
        return (certain + max(0.0, rest), in_p.slope - middle + _RIDGE * weights, rest, u.slope - in_p.slope,
                in_p.curve + _RIDGE * np.eye(len(weights)), u.curve - in_p.curve)

    weights, share = np.zeros(p.shape[1]), 1.0
    now = risk(weights)
    while True:
        value, slope, rest, rest_slope, curve, rest_curve = now
        # The share of the second part that counts: 1 where it is positive, less where it is held at 0.
        curve = curve + share * rest_curve
        a, b = np.linalg.solve(curve, np.stack([slope, rest_slope], axis=1)).T
        share = float(np.clip((rest - rest_slope @ a) / max(rest_slope @ b, 1e-12), 0, 1))
        step = -(a + share * b)
        gain = max(0.0, rest) - max(0.0, rest + rest_slope @ step) - slope @ step - step @ curve @ step / 2
        while gain > _PRECISION:
            now = risk(weights + step)
            if now[0] <= value - gain / 10:
                break
            step, gain = step / 2, gain / 2
        else:
            return Model(edges, weights)
        weights = weights + step


def calibrate(model: Model, rows: np.ndarray, labels: np.ndarray) -> Model:
    """Stretch and shift the log-odds so that scores are the probability of label 1 among labelled texts."""
    odds = _binned(rows, model.edges) @ model.weights
    design = np.stack([odds, np.ones(len(odds))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        expected = _sigmoid(design @ line)
        slope = design.T @ (expected - labels) + 0.1 * (line - [1.0, 0.0])
        curve = (design * (expected * (1 - expected))[:, None]).T @ design + 0.1 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, slope), -1, 1)
    weights = model.weights * line[0]
    weights[-1] += line[1]
    return Model(model.edges, weights)


def measured(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its features, ``form``."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return docs.withColumn("form", measure("text")).drop("text")


def _sampled(known: DataFrame) -> np.ndarray:
    """Features of the texts whose ids have the lowest hashes."""
    rows = known.select("doc_id", "form").orderBy(F.xxhash64("doc_id")).limit(SAMPLE).toPandas()["form"]
    return np.array(rows.tolist(), float).reshape(-1, _FEATURES)


def train(forms: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``forms(doc_id, form)`` and the rows of ``labels(doc_id, quality)`` for them.

    Texts labelled 1 are the trusted positives; all texts, whatever their
    label, are the unlabelled ones, and each of them counts. The class prior is
    the share of 1 among the labelled texts, which also calibrate the finished
    score. Repeated labels count as their highest value. Without positives every
    text scores 0.5. ``forms`` are read many times: write them beforehand.
    """
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    known = forms.select("doc_id", "form").join(judged, "doc_id")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    positive = _sampled(known.where("quality = 1"))
    if not len(positive):
        return Model(np.zeros((_FEATURES, _BINS - 1)), np.zeros(_FEATURES * _BINS + 1))
    model = fit(positive, forms, min(prior, 0.99))
    others = _sampled(known.where("quality <> 1"))
    if not len(others):
        return model
    return calibrate(model, np.concatenate([positive, others]), np.repeat([1.0, 0.0], [len(positive), len(others)]))


def score(forms: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` from 0 to 1 to ``forms(form, ...)``; null texts score like empty ones."""
    shared = forms.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batch: pd.Series) -> pd.Series:
        known = shared.value
        rows = np.array(batch.tolist(), float).reshape(-1, _FEATURES)
        return pd.Series(_sigmoid(_binned(rows, known.edges) @ known.weights))

    return forms.withColumn("score", rate("form"))
