"""Language of each document: sparse multinomial logistic regression on TF-IDF character n-grams.

Features are hashed runs of one to three letters, with everything between words read as one boundary.
Their document frequencies come from all documents that may be learnt from. The regression itself is
fitted on a bounded sample of them by follow-the-regularised-leader with an elastic net, so that most
weights are exactly zero. A part of the sample kept aside decides on the penalty and calibrates confidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.texts import BASE, slices, text_bytes

UNDETERMINED = "und"
FEATURES = 1 << 15
#: The sample: at most so many documents of each language.
SAMPLE = 1000
#: Share of the sample kept for calibration: one in so many.
CALIBRATE = 5
EPOCHS = 3
TEMPERATURES = 0.01, 10
ALPHA, BETA, L2 = 5.0, 1.0, 1e-4
#: Penalties on the size of weights, the one that leaves fewest weights first.
PENALTIES = 1.0, 0.3, 0.1
#: Parts of a language that are ranked apart before its sample is drawn, however common it is.
PARTS = 64

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    if not _LETTERS:
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            if (letter := chr(code)).isalpha():
                low = letter.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _LETTERS.append(table)
    return _LETTERS[0]


def grams(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each feature occurs; empty if the text has no letter."""
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    places = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
    letters = _letters()[codes]
    for start, stop in zip(places, places[1:]):
        own = np.concatenate([[0], letters[start:stop], [0]]).astype(np.uint32)
        own = own[np.concatenate([[True], (own[1:] != 0) | (own[:-1] != 0)])]
        if len(own) < 2:
            yield np.zeros(0, np.int64)
            continue
        one = own * np.uint32(BASE & 0xFFFFFFFF)
        two = (one[:-1] ^ own[1:]) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ own[2:]) * np.uint32(0xC2B2AE35)
        yield np.bincount(np.concatenate([one[1:-1], two, three]) >> np.uint32(17), minlength=FEATURES)


@dataclass
class Classifier:
    """Weights for each feature and language; empty where nothing could be learnt."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[at] + self.bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        for batch in slices(batches):
            for counts in grams(batch["text"]):
                if len(counts):
                    found[:-1] += counts > 0
                    found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.record_batch({"feature": at, "texts": found[at]})

    found = (texts.mapInArrow(count, "feature long, texts long").groupBy("feature")
             .agg(F.sum("texts").alias("texts")).toArrow())
    totals = np.zeros(FEATURES + 1, np.int64)
    totals[found["feature"].to_numpy()] = found["texts"].to_numpy()
    return totals[:-1], int(totals[-1])


def fit(labelled: DataFrame) -> Classifier:
    """Learn from columns text and lang of ``labelled``; null texts and languages teach nothing."""
    known = labelled.where("text is not null and lang is not null")
    frequencies, number = _document_frequencies(known.select("text"))
    # Which rows are sampled depends on their content only, not on how the table is split.
    keyed = known.select("lang", F.xxhash64("text").alias("key")).distinct()
    chosen = keyed.withColumn("part", F.pmod("key", F.lit(PARTS)))
    for groups in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy("key"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= SAMPLE).drop("rank")
    chosen = chosen.drop("part")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(np.flatnonzero(c), c) for c in grams(batch["text"])]
            yield pa.record_batch({"lang": batch["lang"], "key": batch["key"],
                                   "at": [at.astype(np.uint16).tobytes() for at, _ in found],
                                   "counts": [c[at].astype(np.uint32).tobytes() for at, c in found]})

    sample = (known.select("text", "lang", F.xxhash64("text").alias("key")).join(chosen, ["lang", "key"], "left_semi")
              .select("text", "lang", "key").mapInArrow(vectors, "lang string, key long, at binary, counts binary")
              .dropDuplicates(["lang", "key"]).toArrow().sort_by([("key", "ascending"), ("lang", "ascending")]))
    languages = sorted(set(sample["lang"].to_pylist()))
    idf = np.log((1 + number) / (1 + frequencies)) + 1
    model = Classifier(languages, idf, np.zeros((FEATURES, len(languages))), np.zeros(len(languages)))
    rows = []
    for lang, at, counts in zip(*(sample[name].to_pylist() for name in ("lang", "at", "counts"))):
        if at:
            dense = np.zeros(FEATURES, np.int64)
            dense[np.frombuffer(at, np.uint16)] = np.frombuffer(counts, np.uint32)
            rows.append((*model.vector(dense), languages.index(lang)))
    if rows:
        learnt, aside = [row for k, row in enumerate(rows) if k % CALIBRATE or len(rows) < CALIBRATE], rows[::CALIBRATE]
        models = [_follow_the_leader(model, learnt, penalty) for penalty in PENALTIES]
        model = min(models, key=lambda one: sum(one.logits(at, values).argmax() != true for at, values, true in aside))
        _calibrate(model, aside)
    return model


def _follow_the_leader(model: Classifier, rows: list[tuple[np.ndarray, np.ndarray, int]], penalty: float) -> Classifier:
    """``model`` after FTRL-proximal steps over ``rows``: each weight follows from its summed gradients ``z`` and
    squares ``n``."""
    model = replace(model, bias=np.zeros_like(model.bias))
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    bias_n = np.zeros_like(model.bias)
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, values, language = rows[k]
            own_z, own_n = z[at], n[at]
            weights = np.where(np.abs(own_z) <= penalty, 0.0,
                               (np.sign(own_z) * penalty - own_z) / ((BETA + np.sqrt(own_n)) / ALPHA + L2))
            error = _softmax(values @ weights + model.bias)
            error[language] -= 1
            gradient = values[:, None] * error
            squares = own_n + gradient ** 2
            z[at] = own_z + gradient - (np.sqrt(squares) - np.sqrt(own_n)) / ALPHA * weights
            n[at] = squares
            bias_n += error ** 2
            model.bias -= 0.1 * error / (1 + np.sqrt(bias_n))
    return replace(model, weights=np.where(np.abs(z) <= penalty, 0.0, (np.sign(z) * penalty - z) / ((BETA + np.sqrt(n)) / ALPHA + L2)))


def _calibrate(model: Classifier, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Pick the temperature under which the rows kept aside are most probable.

    They count as if one further row had been mistaken; else a model without mistakes would be sure of anything.
    """
    logits = np.array([model.logits(at, values) for at, values, _ in rows])
    true = np.array([language for _, _, language in rows])

    def loss(temperature: float) -> float:
        chances = np.log(np.maximum(_softmax(logits / temperature), 1e-300))
        return -float(chances[np.arange(len(true)), true].sum() + chances.mean(axis=0).mean())

    model.temperature = float(min(np.geomspace(*TEMPERATURES, 100), key=loss))


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with columns lang_pred and lang_score (0 to 1), predicted from column text alone.

    Learns from the rows where ``learn`` is true and column lang is not null. ``und`` with score 0 stands
    where a text is null or has no letter, and everywhere if there is nothing to learn from. All other
    columns stay as they are; columns already named lang_pred or lang_score are replaced.
    """
    model = fit(docs.where(learn).select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            languages, scores = [], []
            for counts in grams(batch["text"]):
                if len(counts) and model.languages:
                    chances = _softmax(model.logits(*model.vector(counts)) / model.temperature)
                    languages.append(model.languages[int(chances.argmax())])
                    scores.append(float(chances.max()))
                else:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)
