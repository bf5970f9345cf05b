"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Characters are letters in lower case; anything else is a gap between words. A text is
described by its one to three character runs within words, gaps at either end included,
hashed to a fixed number of features. Document frequencies are counted over all training
texts. The weights are fitted to a sample of bounded size for each language, and part of
that sample sets the temperature that turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.linear import fit_temperature, softmax, train_ftrl
from ledgerhouse.llm.staging import hint_if_small, sample_groups, stage
from ledgerhouse.llm.textscan import class_table, chunks, code_points

FEATURES = 1 << 16
#: The fit uses at most this many texts of each language.
SAMPLE = 1000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: One row for each language: weight times inverse document frequency of each feature.
    weights: np.ndarray
    idf: np.ndarray
    temperature: float


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts in order, where those of each text begin, and which texts have a letter."""
    chars, first = code_points(["", *(t.lower() for t in texts)])
    letters = class_table("letter", str.isalpha)[chars]
    keep = letters | np.concatenate([[True], letters[:-1]])
    text = np.repeat(np.arange(-1, len(texts)), np.diff(first))[keep]
    x = np.where(letters, chars, 0)[keep].astype(np.uint64)
    before = np.concatenate([[0], x[:-1]]).astype(np.uint64)
    earlier = np.concatenate([[0, 0], x[:-2]]).astype(np.uint64)[: len(x)]
    found, owner = [], []
    for n, (code, has) in enumerate(
        ((x, x > 0), (x + (before << np.uint64(21)), (x > 0) | (before > 0)),
         (x + (before << np.uint64(21)) + (earlier << np.uint64(42)), before > 0))
    ):
        # a gap after a text's last word belongs to that text, as its separator does
        found.append(((code[has] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n * 0x632BE59BD9B4E019)) >> np.uint64(48)).astype(np.int64))
        owner.append(text[has])
    counts = [np.bincount(o[o >= 0], minlength=len(texts)) for o in owner]
    begin = np.concatenate([[0], np.cumsum(sum(counts))])
    out = np.empty(begin[-1], np.int64)
    offset = begin[:-1].copy()
    for f, o, c in zip(found, owner, counts):
        f, o = f[o >= 0], o[o >= 0]
        out[np.arange(len(f)) - np.repeat(np.cumsum(c) - c, c) + np.repeat(offset, c)] = f
        offset += c
    return out, begin, counts[0] > 0


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        rows += batch.num_rows
        for _, _, part in chunks(batch.column(0)):
            grams, begin, _ = _grams(part)
            for i in range(len(part)):
                seen = np.zeros(FEATURES, bool)
                seen[grams[begin[i] : begin[i + 1]]] = True
                total += seen
    at = np.flatnonzero(total)
    yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(total[at], rows))], ["feature", "texts"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, part in chunks(batch.column(1)):
            grams, begin, _ = _grams(part)
            found = [np.unique(grams[begin[i] : begin[i + 1]], return_counts=True) for i in range(len(part))]
            yield pa.record_batch(
                [batch.column(0).slice(a, b - a), pa.array([f.astype(np.uint16).tobytes() for f, _ in found], pa.binary()),
                 pa.array([c.astype(np.float32).tobytes() for _, c in found], pa.binary())],
                ["lang", "features", "counts"],
            )


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE
) -> LanguageModel | None:
    """Fit a model to the rows of ``docs`` that have a text and a language; None if there are none.

    The sample of each language is chosen by a hash of the id, so reruns agree.
    """
    docs = docs.select(F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    counted = docs.select("text").mapInArrow(_frequencies, "feature bigint, texts bigint").groupBy("feature").agg(F.sum("texts").alias("n"))
    frequency = {r.feature: r.n for r in counted.collect()}  # a row for each feature at most
    total = frequency.pop(-1, 0)
    if not total:
        return None
    idf = np.log((1 + total) / (1.0 + np.bincount(list(frequency), list(frequency.values()), FEATURES))) + 0.1

    chosen = stage(sample_groups(docs.select("lang", "key"), "lang", "key", sample), "language-sample")
    texts = docs.join(F.broadcast(chosen), ["lang", "key"])
    rows = texts.select("lang", "text").mapInArrow(_vectors, "lang string, features binary, counts binary").toPandas()
    rows = rows.sort_values(["lang", "features", "counts"], ignore_index=True)

    languages = sorted(rows.lang.unique())
    classes = rows.lang.map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    vectors = []
    for f, c in zip(rows.features, rows.counts):
        at = np.frombuffer(f, np.uint16).astype(np.int64)
        x = np.frombuffer(c, np.float32) * idf[at]
        vectors.append((at, x / max(x.sum(), 1e-9) * _SCALE))
    held = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~held)
    weights = train_ftrl([vectors[i] for i in fit], np.eye(len(languages))[classes[fit]], FEATURES, l1=0.02)
    scores = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(held)]).reshape(-1, len(languages))
    return LanguageModel(languages, (weights.T * idf * _SCALE), idf, fit_temperature(scores, classes[held]))


#: Values of a text's features add up to this.
_SCALE = 20.0


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter, or any text without a model, is ``und`` with score 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages alone

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for a, b, part in chunks(batch.column(1)):
                names, best = np.full(b - a, UNKNOWN, object), np.zeros(b - a)
                if model:
                    grams, begin, known = _grams(part)
                    at = begin[:-1][known]
                    if len(at):
                        size = np.add.reduceat(model.idf[grams], at)
                        scores = np.stack([np.add.reduceat(w[grams], at) / size for w in model.weights], axis=1)
                        chance = softmax(scores / model.temperature)
                        names[known] = np.array(model.languages, object)[chance.argmax(axis=1)]
                        best[known] = chance.max(axis=1)
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(names, pa.string()), pa.array(best)], [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the rows themselves teach, with the same columns.

    A document goes if its text is null, has no letter, or fits no language with a probability of ``least_score``.
    If no row has both a text and a language, nothing can be learnt: then only texts that are null or have no letter go.
    """
    model = train_language_model(docs, id_col, text_col, lang_col)
    if model is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = predict_languages(docs, model, id_col, text_col)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select(id_col).distinct()
    return docs.join(hint_if_small(stage(rejected, "rejected"), 16), id_col, "left_anti").select(docs.columns)
