"""Operations on documents, held against plain versions on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import components, decontaminate, language_id, line_dedup, mixing, near_dedup, toxicity
from ledgerhouse.llm.textscan import scan

DOCS = "doc_id long, text string, lang string, source string"


def _words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n)]


def _changed(words, places):
    return ["changed" if i in places else w for i, w in enumerate(words)]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    words = scan(["The cat. THE CÄT2", "", "x the"])
    the, cat, again, other = words.hashes[:4]
    assert the == again == words.hashes[5] and cat != other
    assert words.first.tolist() == [0, 4, 4, 6]


def test_components_match_union_find(spark):
    r = random.Random(1)
    links = [(r.randint(0, 150), r.randint(0, 150)) for _ in range(110)] + [(500 + i, 501 + i) for i in range(40)] + [(3, None), (7, 7)]
    root = {n: n for pair in links for n in pair if n is not None}

    def find(n):
        return n if root[n] == n else find(root[n])

    for a, b in links:
        if b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    linked = {n for a, b in links if b is not None and a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: find(n) for n in linked}


def test_near_duplicate_classes(spark):
    base, long = _words(1, 120), _words(2, 3000)
    rows = [
        (10, " ".join(base)), (3, " ".join(base).upper() + " !"),  # copies but for case and punctuation
        (11, " ".join(_changed(base, {60}))), (12, " ".join(_changed(base, {60, 100}))),
        (20, " ".join(_words(3, 120))), (21, " ".join(base[60:] + _words(4, 60))),
        (30, " ".join(long)), (31, " ".join(long[40:])), (40, None), (41, ""), (42, "?!"), (43, "one word"), (44, "one word"), (None, "x"), (20, " ".join(_words(3, 120))),
    ]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {r.doc_id: (r.class_id, r.class_size) for r in found.collect()}
    group = dict.fromkeys((3, 10, 11, 12), (3, 4))
    alone = {n: (n, 1) for n in (20, 21, 40, 41, 42)}
    assert classes == group | alone | dict.fromkeys((30, 31), (30, 2)) | dict.fromkeys((43, 44), (43, 2))


def test_large_group_loses_no_link(spark, monkeypatch):
    """Every pair of a group of similar texts, compared one by one, ends in one class."""
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    monkeypatch.setattr(near_dedup, "HUBS", 2)
    base, r = _words(5, 150), random.Random(5)
    texts = [_changed(base, set(r.sample(range(150), r.randint(0, 5)))) for _ in range(120)]
    runs = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    kinds = list(range(120))
    for a in range(120):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                kinds = [kinds[b] if k == kinds[a] else k for k in kinds]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    missed = [i for i in range(120) if len({found[j] for j in range(120) if kinds[j] == kinds[i]}) > 1]
    assert not missed


def test_finds_copies_with_one_word_in_twenty_changed(spark):
    """Pairs of made-up texts, up to five words in a hundred exchanged, left out or put in; some only share a passage."""
    r, texts = random.Random(8), []
    for i in range(200):
        text = _words(1000 + i, r.choice([60, 100, 400]))
        copy = list(text)
        for at in sorted(r.sample(range(len(text)), len(text) * (1 + i % 5) // 100), reverse=True):
            copy[at : at + 1] = r.choice([["changed"], [], [copy[at], "more"]])
        texts += [text, copy, text[: len(text) // 2] + _words(5000 + i, len(text) // 2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_dedup.near_duplicates(docs).collect()}
    assert sum(found[i] == found[i + 1] for i in range(0, 600, 3)) >= 190
    assert all(found[i] // 3 == i // 3 for i in found) and all(found[i] == i for i in range(2, 600, 3))


def test_keep_one_of_each_class_and_clashing_columns(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", 1, "x"), (1, "A b c d e f", 2, None), (None, "a", 3, "y")], "doc_id long, text string, id int, class_id string")
    assert sorted(r.id for r in near_dedup.keep_one(docs).collect()) == [2, 3]


def test_moved_text_lowers_the_alignment():
    a = np.arange(100)
    assert near_dedup.alignment_similarity(a, a, (100, 100)) == 1
    moved = np.concatenate([a[50:], a[:50]])
    assert near_dedup.alignment_similarity(moved, a, (100, 100)) < 0.8


def test_boilerplate_lines(spark):
    body = lambda i: f"own line {i} of this page\nanother {i} with more text in it"
    rows = [(i, f"Menu | About\n{body(i)}\n\n Menu | About ", "en", "a") for i in range(30)]
    rows += [(100 + i, f"Menu | About\n{body(100 + i)}", "en", "b") for i in range(2)]  # on too few pages of that site
    rows += [(200 + i, body(7), "en", None) for i in range(5)] + [(300, None, None, "a"), (301, "", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("site", F.lit(1)).withColumn("boilerplate", F.lit(2))
    out = line_dedup.drop_boilerplate(docs)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and len(texts) == len(rows)
    assert all(texts[i] == f"{body(i)}\n" for i in range(30))
    assert texts[100] == f"Menu | About\n{body(100)}" and texts[300] is None and texts[301] == ""
    assert all(texts[200 + i] == body(7) for i in range(5))  # copies of one page stay whole


def test_short_pages_lose_a_long_menu_and_copies_stay_whole(spark):
    menu = "\n".join(" ".join(_words(50 + i, 8)) for i in range(12))
    article = [" ".join(_words(80 + i, 12)) for i in range(10)]
    edited = lambda i: "\n".join(" ".join(_changed(line.split(), {i} if n == i else ())) for n, line in enumerate(article))
    rows = [(i, f"{menu}\nnews of day {i}", "en", "a") for i in range(20)] + [(100 + i, edited(i), "en", "a") for i in range(6)]
    texts = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert texts == {i: f"news of day {i}" for i in range(20)} | {100 + i: edited(i) for i in range(6)}


ITEM = "Anna has 12 apples and gives 5 km of the apples to Peter before she walks 12 miles home again"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"Before it. {ITEM} and after.", (20, False)),
        (ITEM.replace("12", "31").replace("Peter", "Maria"), (20, True)),
        (ITEM.replace("12 apples", "31 apples"), (17, False)),  # all words after the changed one are copied
        (ITEM.replace("12 apples", "31 apples").replace("Peter", "Maria"), None),  # 12 can't be both 31 and 12
        (" ".join(ITEM.split()[:10]), None),
        ("", None),
        (None, None),
    ],
)
def test_benchmark_passages(spark, text, expected):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([(5, text), (6, "nothing of the kind in this text, which goes on for some more words")], "doc_id long, text string")
    found = [(r.doc_id, r.item_id, r.words, r.changed) for r in decontaminate.find_benchmark_items(docs, items).collect()]
    assert found == ([(5, 1, *expected)] if expected else [])
    assert decontaminate.drop_contaminated(docs, items).count() == 2 - bool(expected)


def _found(spark, items, docs):
    """Which items each document holds; both are lists of texts."""
    table = lambda texts, name: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    found = decontaminate.find_benchmark_items(table(docs, "doc_id"), table(items, "item_id")).collect()
    return {(r.doc_id, r.item_id): (r.words, r.changed) for r in found}


def test_benchmark_items_with_other_names_numbers_and_case(spark):
    tom = "Tom has 3 red apples in his bag. Tom eats 2 of them after school. Tom gives 1 to his little sister."
    rent = "the yearly rent of the old house rose by 900 since the new owner moved in with family"
    german = "Gestern hat der alte Lehrer dem neuen Kind in der Schule ein Buch und einen Stift aus Holz gegeben"
    docs = [tom.replace("Tom", "Ann"), rent.replace("900", "1,200"), rent.replace("900", "2.5"), german.lower(), tom.upper()]
    assert _found(spark, [tom, rent, german], docs) == {
        (0, 0): (22, True), (1, 1): (18, True), (2, 1): (18, True), (3, 2): (19, False), (4, 0): (22, False)
    }


def test_benchmark_items_of_numbers_and_short_ones(spark):
    series, names = "3 5 8 13 21 34 55 89 144 233 377 610 987 1597", "Anna Ben Carl Dora Emil Frida Gustav Hanna Ivo Jana"
    short, phrase = "Who wrote this old play?", "the quick brown fox jumps over a fence"
    docs = [f"So it goes: {series} and on.", series.replace("13", "14"), f"They met {names.lower()} there.", f"Asked again: {short} Nobody knew, so: {short}", f"Here {phrase} again."]
    assert _found(spark, [series, names, short, f"{phrase} {series}"], docs) == {
        (0, 0): (14, False), (0, 3): (14, False), (2, 1): (10, False), (3, 2): (5, False)
    }


def test_routing_repeats_as_little_as_possible():
    assert mixing.route([(("a", "b"), 10), (("a",), 10)], {"a": 10, "b": 10}) == [{"a": 0, "b": 10}, {"a": 10}]
    flow = mixing.route([(("a", "b"), 10), (("a",), 4)], {"a": 12, "b": 9})
    assert sum(f["a"] for f in flow if "a" in f) == 12 and flow[0]["b"] == 9


def test_targets_share_out_what_a_source_cannot_use():
    aims = mixing.targets({"a": 10, "b": 100, None: 90}, [1, 2, 3])
    assert aims["a"] == 30 and aims["b"] == pytest.approx(68) and aims[None] == pytest.approx(102)


def test_mix_meets_targets(spark):
    rows = [(i, " ".join("w" * (i % 40)), "en", ["a", "b", None][i % 3]) for i in range(300)] + [(400, None, None, "c")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), F.array("source"), [1, 2, 3])
    docs = mix.documents.collect()
    assert len(docs) == 301 and all(0 <= d.taken <= 3 * d["size"] for d in docs)
    for s in mix.sources.collect():
        assert sum(d.taken for d in docs if d.sources == [s.source]) == round(s.target)
    again = mixing.mix_sources(spark.createDataFrame(rows, DOCS), F.array("source"), [1, 2, 3]).documents
    assert sorted((d.doc_id, d.taken) for d in docs) == sorted((d.doc_id, d.taken) for d in again.collect())


def test_language_of_held_out_texts(spark):
    sounds = {"xx": ["ka", "ro", "mi"], "yy": ["sch", "unt", "ig"], "zz": ["oui", "eau", "ç"]}
    r = random.Random(3)
    text = lambda lang: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(r.randint(3, 60)))
    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(list(sounds) * 60)]
    model = language_id.train_language_model(spark.createDataFrame(rows[:120], DOCS))
    asked = rows[120:] + [(900, None, None, None), (901, "12 ?!", "xx", "s"), (902, "", "xx", "s")]
    found = {p.doc_id: p for p in language_id.predict_languages(spark.createDataFrame(asked, DOCS), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[120:])
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (900, 901, 902))


def test_texts_without_any_known_language_stay(spark):
    rows = [(1, "some text", None, "s"), (2, "été", None, "s"), (3, "12 ?!", None, "s"), (4, None, None, "s"), (5, "", None, "s")]
    assert sorted(r.doc_id for r in language_id.drop_unknown_languages(spark.createDataFrame(rows, DOCS)).collect()) == [1, 2]


def test_toxicity_of_held_out_texts(spark):
    """Abuse is a listed word or one of an invented kind that only labels show."""
    r = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = _words(i, r.randint(5, 80)) + ([r.choice(["Idiot!", "zoggerix", "zoggeran"])] if toxic else [])
        r.shuffle(words)
        rows.append((i, " ".join(words), None, None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], DOCS)
    model = toxicity.train_toxicity_model(docs, spark.createDataFrame([*labels[:300], (900, 1), (None, 1), (5, None)], "doc_id long, toxic int"))
    scores = {s.doc_id: s.score for s in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.3) == bool(t) for i, t in labels[300:])
    assert right >= 97 and max(scores[900], scores[901]) < 0.3 and len(scores) == 402


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert toxicity.train_toxicity_model(docs, labels) is None and language_id.train_language_model(docs) is None
    for out in (
        near_dedup.keep_one(docs), line_dedup.drop_boilerplate(docs), decontaminate.drop_contaminated(docs, items),
        mixing.keep_mixed(docs, [1]), language_id.drop_unknown_languages(docs), toxicity.score_toxicity(docs, None),
    ):
        assert out.count() == 0


def test_the_mix_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None, f"text number {i} of no id", "a", i) for i in range(40)] + [(7, "one two " * i, "a", i) for i in range(5)] + [(1, "b " * 3000, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    kept = mixing.keep_mixed(docs, [1.0, 1.0])
    assert kept.columns == [*docs.columns, "_taken"]
    found = kept.collect()
    size = {r[:4]: len(r[1].split()) for r in rows}
    # the smaller source is taken three times, all of it
    assert sorted((r[1], r[4]) for r in found if r.source == "a") == sorted((r[1], 3 * size[r[:4]]) for r in rows if r[2] == "a" and size[r[:4]])
    again = mixing.keep_mixed(docs.repartition(3), [1.0, 1.0]).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
