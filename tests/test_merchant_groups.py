"""Merchants registered twice, against a plain comparison of all pairs."""

import random
import re

from ledgerhouse.operators.components import linked_groups
from ledgerhouse.plans.merchant_groups import duplicate_merchants, similar_names
from ledgerhouse.sources.store import TableStore

SCHEMA = "merchant_id string, merchant_name string, country_code string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(rng, name, edits):
    for _ in range(edits):
        at = rng.randrange(len(name))
        name = name[:at] + rng.choice(["", "é", name[at] + "x"]) + name[at + 1 :]
    return name


def test_groups_equal_those_of_all_pairs(spark, scratch):
    rng = random.Random(5)
    rows = []
    for length in (4, 8, 9, 10, 11, 17, 18, 19, 20, 26, 27, 28, 29, 30, 31, 39, 40, 63, 200):
        name = "".join(rng.choice("abcdeñ") for _ in range(length))
        # made-up variants, some just beyond what still counts as alike
        rows += [(name, "DE")] + [(edited(rng, name, n), "DE") for n in (0, 1, 1, 2, 2, 3, 4, length // 10, length // 10 + 1)] + [(name, "FR")]
    rows += [("Common  Name Trading ", "DE")] * 30 + [("common name tradin", "DE"), (None, "DE"), ("  ", "DE"), (None, "DE")]
    rows = [(f"M{i:04}", *row) for i, row in enumerate(rows)]
    rows += [rows[0], ("M0005", "quite another name", "FR"), ("M0300", "quite another name", "FR")]
    found = duplicate_merchants(spark.createDataFrame(rows, SCHEMA), TableStore(spark, scratch))

    named = [(i, " ".join(n.lower().split(" ")).strip(), c) for i, n, c in rows if n and n.strip()]
    named = [(i, " ".join(filter(None, n.split(" "))), c) for i, n, c in named]
    links = {(i, j) for i, a, c in named for j, b, d in named if i < j and c == d and (a == b or distance(a, b) * 10 <= max(len(a), len(b)))}
    root = roots({i for i, *_ in named}, sorted(links))
    linked = {i for pair in links for i in pair}
    assert sorted(map(tuple, found.collect())) == sorted((i, root[i]) for i in linked)


def test_long_names_with_a_common_ending(spark, scratch):
    ending = " official store of " + "zor va li ken ta mo ri qua bel dan " * 20  # made-up names
    rows = [(f"M{i:03}", f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3}{ending}", "DE") for i in range(60)]
    found = duplicate_merchants(spark.createDataFrame(rows, SCHEMA), TableStore(spark, scratch))
    assert sorted(map(tuple, found.collect())) == [(i, "M000") for i, *_ in rows]

    # such names share a hundred texts; their pairs are put together by id, without the names
    pairs = similar_names(spark.createDataFrame([("DE", "name", "M1")], "country_code string, name string, node string"))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert [re.sub(r"#\d+", "", keys) for keys in re.findall(r"Aggregate \[(.*?)\]", plan)] == ["country_code, a, b"]


def test_no_merchants(spark, scratch):
    assert duplicate_merchants(spark.createDataFrame([], SCHEMA), TableStore(spark, scratch)).count() == 0


def test_groups_of_long_chains_and_stars(spark, scratch):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(5000, 5000), (None, 3), (7, None), (2, 1)]
    found = linked_groups(spark.createDataFrame(links, "a long, b long"), TableStore(spark, scratch)).collect()
    groups = {}
    for node, root in found:
        groups.setdefault(root, []).append(node)
    assert sorted(map(sorted, groups.values())) == [list(range(301)), list(range(1000, 1200))]
