"""Phrase mining against counts of every phrase in a dictionary."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerhouse.llm import collocations, jobs
from ledgerhouse.llm.collocations import find_collocations

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(docs, longest=4, least=30, covered=80, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) from (lang, text) pairs."""
    f, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        gone = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * a >= covered * counts[q[i:j]]}
        rows = []
        for p, a in phrases.items():
            if p not in gone:
                score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts(rng, count):
    """Made-up texts from few words, with spaces, breaks and capitals at random places."""
    words = ["New", "york", "new", "york City", "hall", "the", "THE", "of", "Ärger", "ärger", "\x1c", "a-b", "日本 語", "the the", "x"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]
    return ["".join(w for _ in range(rng.randrange(30)) for w in (rng.choice(words), rng.choice(gaps))) for _ in range(count)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_counting_everything(spark, monkeypatch, small):
    if small:  # many blocks, partial counts and ranges that begin inside a phrase
        for name, value in {"BLOCK_BYTES": 64, "HELD_HASHES": 50, "HELD_PHRASES": 20, "RANGE": 7}.items():
            monkeypatch.setattr(collocations, name, value)
    rng = random.Random(3)
    docs = [(rng.choice(["en", "de", None, "und"]), t) for t in made_up_texts(rng, 800)] + [("en", None), (None, ""), ("fr", "once")]
    docs += [("en", "same words again and again")] * 40
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    found = find_collocations(frame, least=12, top=60)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(docs, least=12, top=60)


def test_clashing_columns_long_text_and_no_rows(spark):
    text = "one two three " * 100_000 + "x" * 2_000_000
    docs = spark.createDataFrame([(text, "en", 1, 2)], "text string, lang string, phrase int, f int")
    assert [tuple(r) for r in find_collocations(docs).collect()] == plain_collocations([("en", text)])
    assert find_collocations(docs.limit(0)).count() == 0


def test_job(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in jobs.phrase_collocations(spark, source).collect()) == plain_collocations(docs)


def test_each_phrase_is_counted_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    docs = spark.createDataFrame([("en", "one two three four five")] * 40, "lang string, text string").mapInArrow(counted, "lang string, text string")
    counts = {r.phrase: r.f for r in collocations.phrase_counts(docs, longest=4, least=30).collect()}
    assert counts["one two three four"] == 40 and counts[""] == 200 and len(counts) == 15
    assert read.value == 3 * 40  # words with pairs, then three words, then four
