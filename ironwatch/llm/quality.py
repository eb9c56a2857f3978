"""Text quality learned from trusted good texts and unlabelled web text.

Web text is a mixture of good and bad documents, and only some good ones are known.  The classifier minimises the
non-negative risk of positive-unlabelled learning: losses on unlabelled text stand for bad text after the share that
good documents contribute is taken off, and never below zero.  That share, the class prior, is estimated from the
same two samples.

A text is described by how often short runs of character classes occur in it (capitals, digits, marks, line ends and
so on), with repeated words and lines beside them, so the description has one size for every length and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.labelled import in_fold, sample_documents
from ironwatch.llm.words import split_words, text_bytes
from ironwatch.sources.tables import read

#: Trusted texts, and as many unlabelled ones twice over, in the training sample.
SAMPLE_ROWS = 2500
PREDICT_AT = 0.3
FOLDS, HELD_OUT = 5, 0
HIDDEN = 24
_TEXTS = 250

#: Character classes: letters, digits, white space and marks that prose uses apart; other marks by their own value.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:", "!?", "'\"()-",
           "#$%&*+", "/\\|<>=@[]^_`{}~"]
_CLASS = np.full(256, len(_GROUPS), np.int64)  # the last class: everything outside ASCII, and control characters
for _number, _chars in enumerate(_GROUPS):
    _CLASS[list(_chars.encode())] = _number
_K = len(_GROUPS) + 1
FEATURES = _K ** 3 + 4


def describe(texts: pa.Array) -> np.ndarray:
    """Feature rows: square roots of the shares of all runs of three classes; the share of distinct words, the mean
    word length, the share of words that repeat the one before, and that of repeated text between line ends."""
    values, ends = text_bytes(texts)
    sizes, n = np.diff(ends), len(texts)
    if not n:
        return np.zeros((0, FEATURES), np.float32)
    kinds = _CLASS[values]
    runs = (kinds[:-2] * _K + kinds[1:-1]) * _K + kinds[2:] if len(kinds) > 2 else np.empty(0, np.int64)
    owner = np.repeat(np.arange(n), sizes)
    inside = owner[:len(runs)] == owner[2:] if len(runs) else np.empty(0, bool)
    counts = np.bincount(owner[:len(runs)][inside] * _K ** 3 + runs[inside], minlength=n * _K ** 3)
    shares = np.sqrt(counts.reshape(n, -1) / np.maximum(sizes - 2, 1)[:, None])
    numbers, words, distinct = split_words(texts)
    own = np.repeat(np.arange(n), words)
    different = np.bincount(np.unique(own * (len(distinct) + 1) + numbers) // (len(distinct) + 1), minlength=n)
    again = np.bincount(own[1:][(numbers[1:] == numbers[:-1]) & (own[1:] == own[:-1])], minlength=n)
    lines = [_repeated(t) for t in texts.to_pylist()]
    more = np.stack([different / np.maximum(words, 1) ** 0.9, sizes / np.maximum(words, 1) / 20,
                     again / np.maximum(words, 1), lines], axis=1)
    return np.concatenate([shares, np.minimum(more, 3)], axis=1).astype(np.float32)


def _repeated(text: str | None) -> float:
    lines = [line for line in (text or "").split("\n") if line]
    return 1 - sum(map(len, set(lines))) / sum(map(len, lines)) if lines else 0.0


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # weights and bias of the hidden layer, then of the output
    prior: float

    def logit(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.centre) * self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.logit(describe(texts)), -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, least: float = 0.2) -> float:
    """Share of good texts among the unlabelled ones, from scores of either sample by any classifier that tells them
    apart somewhat.  Where only good texts score, the samples' tails stand in this ratio; elsewhere it is larger."""
    cuts = np.quantile(good, np.linspace(0, 1 - least, 81))
    tails = np.array([[(good >= c).mean(), (unlabelled >= c).mean()] for c in cuts])
    return float(np.clip((tails[:, 1] / tails[:, 0]).min(), 0.05, 0.99))


def fit_quality(good: pa.Array, unlabelled: pa.Array, seed: int = 11) -> QualityModel:
    """Fit on trusted and unlabelled texts.  With either sample empty every text scores 1/2."""
    p, u = (np.concatenate([np.zeros((0, FEATURES), np.float32), *[
        describe(texts.slice(at, _TEXTS)) for at in range(0, len(texts), _TEXTS)]]) for texts in (good, unlabelled))
    both = np.concatenate([p, u])
    centre, scale = (both.mean(0), 1 / (both.std(0) + 0.02)) if len(both) else (np.zeros(FEATURES),
                                                                                np.ones(FEATURES))
    model = QualityModel(centre.astype(np.float32), scale.astype(np.float32), [], 0.5)
    if not len(p) or not len(u):
        model.layers = [np.zeros((FEATURES, HIDDEN), np.float32), np.zeros(HIDDEN, np.float32),
                        np.zeros(HIDDEN, np.float32), np.zeros(1, np.float32)]
        return model
    p_train, p_check, u_train, u_check = p[::2], p[1::2], u[::2], u[1::2]
    _minimise(model, p_train, u_train, None, seed)  # tells the samples apart, which is enough for the prior
    if len(p_check) and len(u_check):
        model.prior = estimate_prior(model.logit(p_check), model.logit(u_check))
    _minimise(model, p, u, model.prior, seed)
    return model


def _minimise(model: QualityModel, p: np.ndarray, u: np.ndarray, prior: float | None, seed: int, steps: int = 500,
              batch: int = 1000, rate: float = 0.005, decay: float = 1e-3) -> None:
    """Adam on the non-negative risk; without a prior, on the plain loss of trusted against unlabelled texts."""
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, (2 / p.shape[1]) ** 0.5, (p.shape[1], HIDDEN)).astype(np.float32),
              np.zeros(HIDDEN, np.float32), rng.normal(0, 0.3, HIDDEN).astype(np.float32), np.zeros(1, np.float32)]
    model.layers = values
    p, u = (p - model.centre) * model.scale, (u - model.centre) * model.scale
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        xp, xu = p[rng.integers(0, len(p), batch)], u[rng.integers(0, len(u), batch)]
        x = np.concatenate([xp, xu])
        hidden = np.maximum(x @ values[0] + values[1], 0)
        chance = 1 / (1 + np.exp(-np.clip(hidden @ values[2] + values[3], -30, 30)))
        as_good, as_bad = (chance[:batch] - 1) / batch, chance[:batch] / batch  # slopes of the loss on trusted texts
        unknown = chance[batch:] / batch  # and of unlabelled ones taken for bad
        if prior is None:
            slope = np.concatenate([as_good, unknown])
        else:
            bad_loss = -np.log(np.maximum(1 - chance, 1e-12))
            if bad_loss[batch:].mean() >= prior * bad_loss[:batch].mean():
                slope = np.concatenate([prior * (as_good - as_bad), unknown])
            else:  # the estimate for bad text fell below zero: undo what made it so
                slope = np.concatenate([prior * as_bad, -unknown])
        back = slope[:, None] * values[2] * (hidden > 0)
        grads = [x.T @ back + decay * values[0], back.sum(0), hidden.T @ slope + decay * values[2],
                 slope.sum(keepdims=True)]
        for i, grad in enumerate(grads):
            mean[i] = 0.9 * mean[i] + 0.1 * grad
            square[i] = 0.999 * square[i] + 0.001 * grad ** 2
            values[i] -= (rate * mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)) \
                .astype(np.float32)


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents whose ``quality`` is 1 and twice as many of any kind, all outside the
    held-out fold.  No other label is used."""
    fold = ~in_fold(FOLDS, HELD_OUT)
    good = sample_documents(documents, labels.where("quality = 1").where(fold).select("doc_id"), rows)
    rest = sample_documents(documents, documents.where(fold).where("doc_id IS NOT NULL").select("doc_id"), 2 * rows)
    return fit_quality(*[t["text"].combine_chunks() if len(t) else pa.array([], pa.string()) for t in (good, rest)])


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """Score of a text column; null counts as empty, and an empty text has a score like any other."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.score(texts.slice(at, _TEXTS)) for at in range(0, len(texts), _TEXTS)]
            yield pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())
    return F.arrow_udf(score, "double")(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a model fitted on the good ones that ``labels`` knows and unlabelled text."""
    documents = read(spark, tables_dir, "documents")
    model = train_quality(documents, read(spark, tables_dir, "labels"))
    score = quality_score(F.col("text"), model, spark)
    return documents.select("doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), score.alias("score")) \
        .select("*", (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))
