"""Benchmark items in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units after a number turn into typed placeholders.
What is a name is told in three ways, each with windows of its own. Windows of eight template words are looked up among those of the
benchmark, and windows that lie at the same distance from an item's are taken together
as one passage. A passage counts if enough of its windows are copied with their slots. One that
rests on changed slots counts if they are consistent: what stands for one value of the item is
always the same in the document, as in a question asked again with other numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import hint_if_small, stage
from ledgerhouse.llm.textscan import Words, chunks, class_table, mix, runs, scan

WINDOW = 8
#: Windows with fewer words that are no placeholders are found only as copies, slot for slot.
LEAST_PLAIN = 5
#: Windows that make a passage: 13 words in a row. An item that has fewer must match as a whole.
LEAST_WINDOWS = 6
#: Items with fewer words are common phrases, found only where they are a whole line or text.
LEAST_INSIDE = 5
#: Windows of documents are first looked up in a table of so many marks, whatever the size of the benchmark.
MARKS = 1 << 22

UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds ounce ounces
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros usd eur gbp percent degree degrees mph kmh kph watt watts volt volts
""".split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def _gaps(words: Words, marks: str) -> np.ndarray:
    """Which words follow another one after a single character, one of ``marks``."""
    near = np.zeros(len(words.starts), bool)
    near[1:] = words.starts[1:] - words.ends[:-1] == 1
    return near & np.isin(words.chars[words.starts - 1], [ord(c) for c in marks])


def join_numbers(words: Words) -> Words:
    """The same words, with the parts of numbers such as 1,200 or 2.5 as one word."""
    number = class_table("digit", str.isdigit)[words.chars[words.starts]]
    joined = _gaps(words, ".,") & number & np.concatenate([[False], number[:-1]])[: len(number)]
    kept = np.concatenate([[0], np.cumsum(~joined)])
    starts, ends = words.starts[~joined], words.ends[~np.append(joined[1:], False)[: len(joined)]]
    return replace(words, hashes=words.hash(starts, ends), first=kept[words.first], starts=starts, ends=ends)


def templates(words: Words) -> list[np.ndarray]:
    """Hashes of the words, with 1, 2 and 3 for numbers, names and units, for each way to tell names.

    Names are the words with a capital that don't begin a sentence, all words with a capital,
    or none. The second finds other names wherever they stand, the third copies in other case.
    """
    first = words.chars[words.starts]
    number, capital = class_table("digit", str.isdigit)[first], class_table("capital", str.isupper)[first]
    unit = np.isin(words.hashes, scan([" ".join(UNITS)]).hashes) & np.concatenate([[False], number[:-1]])[: len(number)]
    # a capital letter after a space that follows a word directly isn't the start of a sentence
    names = [capital & _gaps(words, " "), capital, np.zeros(len(first), bool)]
    return [np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], words.hashes) for name in names]


def _alone(words: Words, size: int, text: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``size`` words from each word on are all words of a line or of a text."""
    line = np.concatenate([[-1], np.cumsum(words.chars == ord("\n"))[words.starts], [-1]])
    begins, ends = line[1:-1] != line[:-2], line[1:-1] != line[2:]
    last = np.minimum(np.arange(len(text)) + size - 1, len(text) - 1)
    return begins & ends[last] & (line[1:-1] == line[1:-1][last]) | (length[text] == size)


def _template_windows(texts: list[str], sizes: list[int] | None, marks: np.ndarray | None) -> Iterator[tuple]:
    """For each kind of template: text number, place, hash, size and slot values of the windows.

    Those of items have eight words, or all words of a shorter item. Those of documents have
    each of ``sizes`` and are only the ones marked.
    """
    words = join_numbers(scan(texts))
    text, length = words.texts(), np.diff(words.first)
    place = np.arange(len(text)) - words.first[text]
    typings = [(typed, np.concatenate([[0], np.cumsum(typed <= _UNIT)])) for typed in templates(words)]
    for size in sizes or range(1, WINDOW + 1):
        fits = place + size <= length[text]
        if not sizes:
            fits &= np.minimum(length[text], WINDOW) == size
        elif size < LEAST_INSIDE:
            fits &= _alone(words, size, text, length)
        at_all = np.flatnonzero(fits)
        if not len(at_all):
            continue
        copies = runs(words.hashes, size)[at_all]
        for kind, (typed, before) in enumerate(typings):
            at, hashes = at_all, runs(typed, size)[at_all] + np.uint64(kind)
            # a window of little more than placeholders is found only with the same values in them
            telling = size - (before[at + size] - before[at]) >= min(LEAST_PLAIN, size)
            hashes = mix(np.where(telling, hashes, mix(hashes) + copies))
            if sizes:
                keep = np.flatnonzero(marks[hashes & np.uint64(MARKS - 1)])
                if size < WINDOW:  # a short item is one window, so that its first copy in a text is enough
                    seen = mix(mix(hashes[keep] + copies[keep]) + text[at[keep]].astype(np.uint64))
                    keep = keep[np.unique(seen, return_index=True)[1]]
                at, hashes = at[keep], hashes[keep]
            if len(at):
                slots = np.flatnonzero(typed <= _UNIT)
                ends = np.concatenate([[0], np.cumsum(before[at + size] - before[at])])
                inside = np.arange(ends[-1]) + np.repeat(before[at] - ends[:-1], np.diff(ends))
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.hashes[slots[inside]].view(np.int64)))
                yield text[at], place[at], hashes.view(np.int64), kind, size, values


def _windows_of(docs: DataFrame, id_col: str, text_col: str, names: tuple[str, str, str], sizes=None, marks=None) -> DataFrame:
    kind_of_id = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, part in chunks(batch.column(1)):
                ids = batch.column(0).slice(a, b - a)
                for text, place, hashes, kind, size, slots in _template_windows(part, sizes, marks.value if marks else None):
                    yield pa.record_batch(
                        [ids.take(pa.array(text)), pa.array(place), pa.array(hashes), *(pa.array(np.full(len(text), x)) for x in (kind, size)), slots],
                        [names[0], names[1], "window", "kind", "size", names[2]],
                    )

    rows = docs.select(id_col, text_col).where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    return rows.mapInArrow(find, f"{names[0]} {kind_of_id}, {names[1]} bigint, window bigint, kind bigint, size bigint, {names[2]} array<bigint>")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row for each document and each benchmark item that it holds a passage of.

    Columns: the document's id, the item's id, ``words`` (length of the longest passage found) and
    ``changed``, whether some number, name or unit differs from the item's in all such passages. Items of
    fewer than eight words are found wherever all their words stand in a row, those of fewer than five only where
    they are a line of their own or the whole text. Nulls in ids
    or texts, and texts without words, match nothing; repeated rows change nothing.
    """
    items = stage(_windows_of(benchmark, item_col, item_text_col, ("item", "item_place", "item_slots")).distinct(), "items")
    marks = np.zeros(MARKS, bool)
    low = items.select((F.col("window").bitwiseAND(MARKS - 1)).alias("mark")).distinct()
    marks[low.toPandas()["mark"].to_numpy(np.int64)] = True
    sizes = [r[0] for r in items.select("size").distinct().collect()] or [WINDOW]  # eight at most
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    needed = items.groupBy("item").agg(F.least(F.countDistinct("item_place"), F.lit(LEAST_WINDOWS)).alias("needed"))
    items = stage(items.join(needed, "item"), "items")
    found = _windows_of(docs, id_col, text_col, ("doc", "place", "slots"), sizes, shared).join(hint_if_small(items, 200), ["window", "kind", "size"])
    passages = found.withColumn("offset", F.col("place") - F.col("item_place")).groupBy("doc", "item", "offset", "kind", "size", "needed").agg(
        F.countDistinct("item_place").alias("windows"),
        F.size(F.collect_set(F.when(F.col("item_slots") == F.col("slots"), F.col("item_place")))).alias("copied"),
        F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))).alias("pairs"),  # at most one entry for each window of the item
    )
    pairs = F.array_distinct("pairs")
    consistent = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_slots"])))
    differs = F.exists("pairs", lambda p: p["item_slots"] != p["slots"])
    length = F.when(consistent, F.col("windows")).otherwise(F.col("copied"))
    # of the kinds of template, the one that finds most of a passage tells whether it is changed
    longest = F.max(F.struct((length + F.col("size") - 1).alias("words"), (~consistent | ~differs).alias("same")))
    return (
        passages.where(length >= F.col("needed"))
        .groupBy("doc", "item", "offset")
        .agg(longest.alias("p"))
        .groupBy("doc", "item")
        .agg(F.max("p.words").alias("words"), (~F.bool_or("p.same")).alias("changed"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "words", "changed")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item, with the same columns."""
    found = stage(find_benchmark_items(docs, benchmark, id_col, text_col).select(id_col).distinct(), "contaminated")
    return docs.join(hint_if_small(found, 16), id_col, "left_anti").select(docs.columns)
