"""Toxicity scores by weak supervision.

Many voters, each a word list entry, a beginning of words or a pattern of writing, say
"toxic" or nothing about a text. A generative model estimates how often each voter fires
on toxic and on other texts, and how far voters repeat one another beyond that, and gives
every text of a bounded sample a probability. A linear classifier over words and word
beginnings is trained on these probabilities and scores all texts.

Known labels enter in two ways: they suggest voters (word beginnings that are far more
frequent in texts labelled toxic), and the annotators are one more voter, with an
estimated error rate of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.linear import train_ftrl
from ledgerhouse.llm.staging import sample_groups, stage
from ledgerhouse.llm.textscan import Words, chunks, scan

#: Texts of each label that the fit uses at most.
SAMPLE = 4000
#: Word beginnings that the classifier knows at most, and those that vote.
FEATURES = 4000
VOTERS = 400
PREFIXES = (4, 5, 6)

#: Insults and abuse in English, German, French and Spanish; each is a voter.
LEXICON = """
arsehole asshole bastard bitch bullshit clown coward creep cretin cunt dickhead disgusting dumb dumbass
fool freak fuck fucking garbage hate hateful hideous idiot idiotic idiots imbecile jerk lame liar loser losers
lowlife moron moronic morons motherfucker nasty pathetic pig prick psycho repulsive retard scum scumbag shit
shitty slut stupid sucks trash ugly useless vermin vile whore worthless
arschloch dreckig dummkopf fresse hurensohn idioten miststück schlampe scheiße schwachkopf trottel vollidiot wichser widerlich
abruti bâtard connard connasse crétin débile dégueulasse enculé imbécile merde ordure pute salaud salope
basura cabrón cerdo estúpido gilipollas idiota imbécil maricón mierda pendejo perra puta zorra
""".split()

#: Ways of writing that go with abuse.
PATTERNS = (
    r"(?i)\byou(?:'re| are)? (?:a |an |such a )?(?:\w+ )?(?:idiot|moron|loser|clown|fool|pig|joke|disgrace)\b",
    r"(?i)\b(?:shut up|get lost|drop dead|go to hell|kill yourself|nobody likes you)\b",
    r"(?i)\b(?:du|ihr) (?:bist|seid) (?:ein(?:e)? )?\w*(?:idiot|trottel|versager)",
    r"[A-Z]{4,}(?:\W+[A-Z]{3,}){2,}\W*!",
    r"(?i)\b[a-z]\*{2,}[a-z]*\b|[@#$%&!]{5,}",
)


class ToxicityModel(NamedTuple):
    """Sorted hashes of the words and word beginnings that count, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and of its beginnings; a whole word differs from an equal beginning."""
    text = words.texts()
    found = [(text, words.hashes ^ np.uint64(1))]
    for length in PREFIXES:
        which, hashes = words.prefixes(length)
        found.append((text[which], hashes))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def _known(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text number and number of a feature that occurs in it, once, sorted."""
    text, hashes = _word_features(words)
    marks = np.zeros(1 << 16, bool)  # most words are ruled out by 16 of their bits
    marks[features & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(marks[hashes & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(features, hashes[maybe]), len(features) - 1)
    hit = features[at] == hashes[maybe]
    pairs = np.unique(text[maybe[hit]] * len(features) + at[hit])
    return pairs // len(features), pairs % len(features)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.array(batch.column(1).to_pylist(), np.int64)
        for a, b, part in chunks(batch.column(0)):
            text, hashes = _word_features(scan(part))
            order = np.lexsort((text, hashes))
            text, hashes = text[order], hashes[order]
            new = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(hashes) != 0)])[: len(text)]
            text, hashes = text[new], hashes[new]
            first = np.flatnonzero(np.concatenate([[True], np.diff(hashes) != 0])[: len(hashes)])
            if len(first):
                label = toxic[a:b][text]
                yield pa.record_batch(
                    [pa.array(hashes[first].view(np.int64)), pa.array(np.add.reduceat(label, first)), pa.array(np.add.reduceat(1 - label, first))],
                    ["feature", "toxic", "other"],
                )


def fit_label_model(votes: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from what the voters (texts x voters, 0 or 1) say.

    Expectation maximisation estimates how often each voter fires on toxic and on other
    texts; ``labels`` are the annotators' votes and give the start. A voter that fires
    together with others more than the classes explain counts less: its say is divided by
    the sum of its remaining correlations. Silence says nothing, as voters know few of
    the words of one language; only the annotators speak about every text.
    """
    votes = np.column_stack([votes, labels]).astype(float)
    chance = np.where(labels == 1, 0.95, 0.05)
    prior = np.log(chance.mean() / (1 - chance.mean()))
    for _ in range(steps):
        toxic, other = chance.sum(), (1 - chance).sum()
        fires = (chance @ votes + 0.5) / (toxic + 1)
        errs = ((1 - chance) @ votes + 0.5) / (other + 1)
        fires[:-1] = np.maximum(fires[:-1], errs[:-1])  # a voter never speaks for a text
        rest = votes[:, :-1] - np.outer(chance, fires[:-1]) - np.outer(1 - chance, errs[:-1])
        spread = np.sqrt((rest**2).sum(axis=0) + 1)
        shared = (rest.T @ rest) / np.outer(spread, spread)
        say = 1 / np.maximum(1, np.where(shared > 0.1, shared, 0).sum(axis=0))
        score = prior + votes[:, :-1] @ (say * np.log(fires / errs)[:-1])
        score += np.where(labels == 1, np.log(fires[-1] / errs[-1]), np.log((1 - fires[-1]) / (1 - errs[-1])))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return chance


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE
) -> ToxicityModel | None:
    """Fit a model to the texts of ``docs`` that ``labels`` calls toxic (1) or not (0).

    Both tables have ``id_col``. Null texts, ids and labels don't count. None without labels of both
    kinds. At most ``sample`` texts of each label are used, chosen by a hash of the id; the
    share of toxic texts is that of all labels.
    """
    keys = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)")
    totals = {r.toxic: r.n for r in keys.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return None
    chosen = stage(sample_groups(keys, "toxic", "key", sample), "labels")
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).where("text is not null")
    texts = stage(texts.join(F.broadcast(chosen), "key"), "toxicity-sample")
    kind = texts.schema["key"].dataType.simpleString()

    used = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(used) < 2:
        return None
    counts = texts.select("text", "toxic").mapInArrow(_count_features, "feature bigint, toxic bigint, other bigint")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = (F.col("toxic") + 0.5) / (used[1] + 1), (F.col("other") + 0.5) / (used[0] + 1)
    noise = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    counts = counts.where("toxic + other >= 4").withColumn("strength", F.log(share[0] / share[1]) / noise)
    best = counts.where("abs(strength) > 2.5").orderBy(F.abs("strength").desc(), "feature").limit(FEATURES).collect()

    listed = scan(LEXICON).hashes ^ np.uint64(1)
    found = np.array([r.feature for r in best], np.int64).view(np.uint64)
    features = np.unique(np.concatenate([found, listed]))
    strong = [r.feature for r in best if r.strength > 4 and r.toxic > 10 * r.other * used[1] / used[0]][:VOTERS]
    voters = np.flatnonzero(np.isin(features, np.concatenate([np.array(strong, np.int64).view(np.uint64), listed])))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(p) for p in PATTERNS]
        for batch in batches:
            for a, b, part in chunks(batch.column(2)):
                text, feature = _known(scan(part), features)
                first = np.searchsorted(text, np.arange(len(part) + 1))
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(feature, pa.int32())),
                     pa.array([[bool(p.search(t)) for p in patterns] for t in part], pa.list_(pa.bool_()))],
                    ["key", "toxic", "features", "patterns"],
                )

    seen = texts.select("key", "toxic", "text").mapInArrow(describe, f"key {kind}, toxic int, features array<int>, patterns array<boolean>")
    seen = seen.toPandas().sort_values(["key", "toxic"], ignore_index=True)
    there = np.zeros((len(seen), len(features)), bool)
    for i, f in enumerate(seen.features):
        there[i, f] = True
    votes = np.column_stack([there[:, voters], np.array(seen.patterns.tolist())])
    votes = votes[:, votes.any(axis=0)]
    chance = fit_label_model(votes, seen.toxic.to_numpy())
    last = len(features)  # the bias is a feature that every text has
    inputs = [(np.append(np.flatnonzero(x), last), np.ones(np.count_nonzero(x) + 1)) for x in there]
    weights = train_ftrl(inputs, np.column_stack([1 - chance, chance]), last + 1, l1=0.3, passes=6)
    weights = weights[:, 1] - weights[:, 0]
    # the sample has another share of toxic texts than all rows have
    shift = np.log(totals[1] / totals[0]) - np.log(used[1] / used[0])
    keep = np.flatnonzero(weights[:last])
    return ToxicityModel(features[keep], weights[keep], float(weights[last] + shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability that its text is toxic.

    Null and empty texts get the score of a text without any telling word; without a
    model every score is 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most FEATURES numbers and the word list

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for a, b, part in chunks(batch.column(1)):
                total = np.zeros(b - a)
                if model:
                    total += model.bias
                    if len(model.features):
                        text, feature = _known(scan(part), model.features)
                        total += np.bincount(text, model.weights[feature], b - a)
                    total = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(total)], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")
