"""A convolutional text classifier for toxic documents, trained in numpy.

Words are hashed to 32 bits and looked up in a table of embeddings; filters over one, two and three words slide over
the whole text, and the strongest response of each filter anywhere in it decides.  So a few toxic words count in a
text of any length.  The model is fitted on all labelled documents: each task goes over its share of them from the same
start, and the average of the tasks' models is the start of the next round.  Only what a task changed is shuffled, and the
average is taken on the executors.  Word counts and thresholds are taken from all documents, too.  The model is a few megabytes; scoring runs in the tasks, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.encoding import slices
from ironwatch.llm.labelled import in_fold
from ironwatch.llm.storage import stored
from ironwatch.llm.words import split_words
from ironwatch.sources.tables import read

#: Labelled documents that one task trains on, as far as PARTS allows, and the most tasks.
PART_ROWS, PARTS, ROUNDS, SEED = 5000, 32, 5, 7
#: Words with an embedding: those that tell the classes apart best.
VOCABULARY = 1 << 15
WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 12
#: Training documents that a word must occur in to get an embedding; other words are neutral.
MIN_DOCUMENTS = 3
PREDICT_AT = 0.3
FOLDS, HELD_OUT = 4, 2
#: Validation documents of either class that a language needs for a threshold of its own.
LANGUAGE_ROWS = 20
#: Changes of parameters are added up as whole numbers of this fraction, so that their sum does not depend on the order.
_UNIT = 2.0 ** -40
_PAD = max(WIDTHS)
_TEXTS = 500


@dataclass
class ToxicityModel:
    hashes: np.ndarray  # of the known words, ascending
    table: np.ndarray  # their embeddings from row 1 on; row 0 is for other words and for the end of a text
    filters: dict[int, np.ndarray]  # by width: (width, SIZE, FILTERS)
    bias: dict[int, np.ndarray]
    weights: np.ndarray  # of the pooled responses
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = PREDICT_AT

    def parameters(self) -> np.ndarray:
        """All parameters in rows of SIZE numbers, the table first."""
        rest = [np.ravel(part) for w in WIDTHS for part in (self.filters[w], self.bias[w])]
        rest = np.concatenate([*rest, self.weights, [self.shift]])
        return np.concatenate([self.table, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)]).astype(np.float64)

    def with_parameters(self, values: np.ndarray) -> ToxicityModel:
        """A copy with the given :meth:`parameters`."""
        out, rest = deepcopy(self), values[len(self.table):].ravel()
        out.table[:] = values[:len(self.table)]
        for part in [*(part for w in WIDTHS for part in (out.filters[w], out.bias[w])), out.weights]:
            part[...], rest = rest[:part.size].reshape(part.shape), rest[part.size:]
        out.shift = float(np.float32(rest[0]))
        return out

    def rows(self, words: list[bytes]) -> np.ndarray:
        """Table rows of the given words."""
        hashed = np.fromiter(map(crc32, words), np.uint32, len(words))
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashed, at + 1, 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        numbers, counts, distinct = split_words(texts)
        rows, starts = _padded(self.rows(distinct)[numbers] if len(distinct) else numbers, counts)
        out = np.full(len(counts), self.shift, np.float32)
        if not len(counts):
            return out
        for k, width in enumerate(WIDTHS):
            # a filter's response to a known word at each of its places is computed once
            places = [self.table @ self.filters[width][j] for j in range(width)]
            response = places[0][rows]
            for j in range(1, width):
                response[:-j] += places[j][rows[j:]]
                response[starts + counts + _PAD - j] = -np.inf  # reaches into the next text
            pooled = np.maximum(np.maximum.reduceat(response, starts) + self.bias[width], 0)
            out += pooled @ self.weights[k * FILTERS:(k + 1) * FILTERS]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _padded(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with neutral words after each text, so that every filter fits in at its last word, and where texts begin."""
    out = np.zeros(len(rows) + _PAD * len(counts), np.int32)
    out[np.arange(len(rows)) + _PAD * np.repeat(np.arange(len(counts)), counts)] = rows
    return out, np.cumsum(counts + _PAD) - counts - _PAD


def count_words(rows: DataFrame) -> DataFrame:
    """``word`` (its CRC-32) and in how many ``toxic`` and other (``clean``) texts of ``rows`` it stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            numbers, counts, distinct = split_words(batch["text"])
            hashes, word = np.unique(np.fromiter(map(crc32, distinct), np.uint32, len(distinct)), return_inverse=True)
            text = np.repeat(np.arange(len(counts)), counts)
            held = np.unique(text * max(len(hashes), 1) + word[numbers])  # every word once for each text that holds it
            text, word = np.divmod(held, max(len(hashes), 1))
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text] == 1
            yield pa.RecordBatch.from_pydict({
                "word": hashes.astype(np.int64), "toxic": np.bincount(word[toxic], minlength=len(hashes)),
                "clean": np.bincount(word[~toxic], minlength=len(hashes))})
    return rows.mapInArrow(count, "word long, toxic long, clean long").groupBy("word") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def first_model(train: DataFrame, toxic: int, clean: int) -> ToxicityModel:
    """A model to start from.  The first component of a word is how much more often toxic texts hold it."""
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    noise = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    words = count_words(train).where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS) \
        .select("word", odds.alias("odds"), (F.abs(odds) / noise).alias("sure")) \
        .orderBy(F.desc("sure"), "word").limit(VOCABULARY).toPandas().sort_values("word")
    rng = np.random.default_rng(SEED)
    model = ToxicityModel(
        words["word"].to_numpy().astype(np.uint32), rng.normal(0, 0.1, (len(words) + 1, SIZE)).astype(np.float32),
        {w: rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
        {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32))
    model.table[0] = 0
    model.table[1:, 0] = words["odds"] / 3
    for width in WIDTHS:
        model.filters[width][0, 0] = np.abs(model.filters[width][0, 0])
    return model


def train_round(model: ToxicityModel, train: DataFrame, number: int, total: int) -> ToxicityModel:
    """The average of the models that the partitions of ``train`` (``total`` texts) make of ``model``, each by its number of
    texts."""
    shared = train.sparkSession.sparkContext.broadcast(model)
    columns = [f"c{i}" for i in range(SIZE)]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state, texts = deepcopy(shared.value), {}, 0
        rng = np.random.default_rng([SEED, number])
        for batch in (part for whole in batches for part in slices(whole)):
            numbers, counts, distinct = split_words(batch["text"])
            rows, starts = _padded(own.rows(distinct)[numbers] if len(distinct) else numbers, counts)
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.float32)
            _descend(own, rows, starts, counts, toxic, rng.permutation(len(counts)), state)
            texts += len(counts)
        change = own.parameters() - shared.value.parameters()
        place = np.flatnonzero(change.any(1))
        change = np.rint(change[place] * (texts / total / _UNIT)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"place": place, **dict(zip(columns, change.T.copy()))})
    changes = train.mapInArrow(fit, ", ".join(f"{c} long" for c in ["place", *columns])).groupBy("place") \
        .agg(*[F.sum(c).alias(c) for c in columns]).toPandas()  # a row for each word of the table at most
    values = model.parameters()
    values[changes["place"].to_numpy(int)] += changes[columns].to_numpy(float) * _UNIT
    return model.with_parameters(values)


def fit_thresholds(model: ToxicityModel, check: DataFrame) -> None:
    """Set the F1-best thresholds over ``check``, per language where it has enough texts of both classes."""
    grid = F.floor(toxicity_score(F.col("text"), model, check.sparkSession) * 100).cast("int")
    counts = check.select("lang", "toxic", grid.alias("score")).groupBy("lang", "toxic", "score").count().toPandas()

    def table(rows) -> np.ndarray:
        out = np.zeros((2, 101), np.int64)
        np.add.at(out, (rows["toxic"].to_numpy(int), rows["score"].to_numpy(int)), rows["count"].to_numpy(int))
        return out
    if len(counts):
        model.threshold = _best_threshold(table(counts))
    for language, rows in counts.groupby("lang"):
        if table(rows).sum(1).min() >= LANGUAGE_ROWS:
            model.thresholds[language] = _best_threshold(table(rows))


def _best_threshold(counts: np.ndarray) -> float:
    """The F1-best threshold for ``counts`` of texts by class and hundredth of the score; of a range that does equally well,
    the value nearest to PREDICT_AT."""
    above = counts[:, ::-1].cumsum(1)[:, ::-1][:, 5:96]
    f1 = 2 * above[1] / np.maximum(1, counts[1].sum() + above.sum(0))
    best = np.arange(5, 96)[f1 >= f1.max() - 1e-12] / 100
    return float(best[np.abs(best - PREDICT_AT).argmin()])


def _descend(model: ToxicityModel, rows, starts, counts, toxic, order, state: dict, batch: int = 64,
             rate: float = 0.02) -> None:
    """Adam on the logistic loss, once over the texts in ``order``.  Only the winning place of each filter in each text has
    a gradient.  ``state`` keeps the moments from one call to the next."""
    names = ["table", "weights", "shift", *[f"{kind}{w}" for w in WIDTHS for kind in ("filter", "bias")]]
    shift = np.full(1, model.shift, np.float32)
    values = {"table": model.table, "weights": model.weights, "shift": shift}
    for w in WIDTHS:
        values |= {f"filter{w}": model.filters[w], f"bias{w}": model.bias[w]}
    if not state:
        state.update(step=0, mean={n: np.zeros_like(values[n]) for n in names},
                     square={n: np.zeros_like(values[n]) for n in names})
    mean, square = state["mean"], state["square"]
    for at in range(0, len(order), batch):
        docs = order[at:at + batch]
        grads = {n: np.zeros_like(values[n]) for n in names if n != "table"}
        pooled, wins = np.zeros((len(docs), len(model.weights)), np.float32), []
        for k, width in enumerate(WIDTHS):
            places = [model.table @ model.filters[width][j] for j in range(width)] if len(model.table) < 4096 else None
            won = np.zeros((len(docs), FILTERS), np.int64)
            for i, d in enumerate(docs):
                own = rows[starts[d]:starts[d] + counts[d] + _PAD]
                n = len(own) - width + 1
                response = sum(places[j][own[j:j + n]] if places else
                               model.table[own[j:j + n]] @ model.filters[width][j] for j in range(width))
                won[i] = starts[d] + response.argmax(0)
                pooled[i, k * FILTERS:(k + 1) * FILTERS] = response.max(0) + model.bias[width]
            wins.append(won)
        active = pooled > 0
        pooled *= active
        slope = (1 / (1 + np.exp(-(pooled @ model.weights + shift))) - toxic[docs]) / len(docs)
        grads["weights"], grads["shift"] = slope @ pooled, slope.sum(keepdims=True)
        back = slope[:, None] * model.weights * active
        touched, moved = [], []
        for k, width in enumerate(WIDTHS):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            grads[f"bias{width}"] = own.sum(0)
            for j in range(width):
                words = rows[wins[k] + j]  # (docs, FILTERS)
                grads[f"filter{width}"][j] = np.einsum("dfe,df->ef", model.table[words], own)
                touched.append(words.ravel())
                moved.append((own[..., None] * model.filters[width][j].T).reshape(-1, SIZE))
        touched, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        table = np.zeros((len(touched), SIZE), np.float32)
        np.add.at(table, inverse, np.concatenate(moved))
        state["step"] += 1
        step = state["step"]
        for n in names:
            part, grad = (touched, table) if n == "table" else (slice(None), grads[n])
            mean[n][part] = 0.9 * mean[n][part] + 0.1 * grad
            square[n][part] = 0.99 * square[n][part] + 0.01 * grad ** 2
            values[n][part] -= rate * (mean[n][part] / (1 - 0.9 ** step)) / (
                np.sqrt(square[n][part] / (1 - 0.99 ** step)) + 1e-6)
        model.table[0] = 0
    model.shift = float(shift[0])


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``lang``, ``toxic`` and ``check`` (true for a fifth, which only chooses thresholds) of all labelled
    documents outside the held-out fold, dealt to tasks and ordered by a hash, so that a rerun fits the same model."""
    usable = labels.where("toxic IN (0, 1)").where(~in_fold(FOLDS, HELD_OUT)).where("doc_id IS NOT NULL") \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    parts = min(PARTS, max(1, -(-usable.count() // PART_ROWS)))
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    # dealt by the key of the join, the texts are shuffled once, for the join and for the tasks that train on them
    rows = documents.where("doc_id IS NOT NULL").where(~in_fold(FOLDS, HELD_OUT)) \
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang")).repartition(parts, "doc_id") \
        .join(usable.repartition(parts, "doc_id").hint("shuffle_hash"), "doc_id")
    place = F.xxhash64("doc_id", "text")
    return stored(rows.select("text", "lang", "toxic", place.alias("place"), (F.pmod(place, F.lit(5)) == 0).alias("check"))
                  .sortWithinPartitions("place", "lang"))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all documents that ``labels`` (``doc_id`` and ``toxic``: 0, 1; rows with null are left out) marks, but for the
    held-out fold.  Without texts of both classes every document scores the share of toxic ones."""
    rows = labelled_texts(documents, labels)
    train, check = rows.where("NOT check"), rows.where("check")
    counts = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    model = first_model(train, toxic, clean)
    if not (toxic and clean):
        share = min(max(toxic / max(toxic + clean, 1), 1e-4), 1 - 1e-4)
        model.weights[:], model.shift = 0, float(np.log(share / (1 - share)))
        return model
    for number in range(ROUNDS):
        model = train_round(model, train.select("text", "toxic"), number, toxic + clean)
    fit_thresholds(model, check)
    return model


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score of a text column; null and empty texts get the score of a text without known words."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.score(texts.slice(at, _TEXTS)) for at in range(0, len(texts), _TEXTS)]
            yield pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())
    return F.arrow_udf(score, "double")(text)


def threshold_of(language: Column, model: ToxicityModel) -> Column:
    """The calibrated threshold of a language; one for all others, and where the language is null."""
    own = [F.when(language == name, F.lit(at)) for name, at in sorted(model.thresholds.items())]
    return F.coalesce(*own, F.lit(model.threshold))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a model fitted on ``labels``.  ``predicted`` cuts at one threshold for all,
    ``rejected`` at that of the document's language."""
    documents = read(spark, tables_dir, "documents")
    model = train_toxicity(documents, read(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", "lang", toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.select("doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"),
                         (F.col("score") >= threshold_of(F.col("lang"), model)).alias("rejected"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their columns as they were."""
    model = train_toxicity(documents, labels)
    language = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    score = toxicity_score(F.col("text"), model, documents.sparkSession)
    return documents.where(score < threshold_of(language, model))
