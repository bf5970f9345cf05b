"""Short benchmark items are common phrases: they count only on a line of their own."""

import pytest

from ledgerhouse.llm.decontaminate import drop_contaminated, find_benchmark_items

ITEMS = [(1, "Paris"), (2, "What is it?"), (3, "Which metal melts at 30 degrees?")]


@pytest.mark.parametrize(
    "text,items",
    [
        ("Last year we went to Paris by train and stayed for a week.", []),
        ("Nobody could say what is it that makes bread rise.", []),
        ("A first line.\nParis\nA last line.", [1]),
        ("First question:\n  what is it?  \nNobody knew.", [2]),
        ("What is\nit? Nobody knew.", []),
        ("Paris.", [1]),
        ("What\nis it", [2]),
        ("They asked which metal melts at 30 degrees, and why.", [3]),
    ],
)
def test_short_items(spark, text, items):
    docs = spark.createDataFrame([(7, text), (8, None), (9, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(r.item_id for r in find_benchmark_items(docs, benchmark).collect()) == items
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == ({8, 9} if items else {7, 8, 9})
