"""Phrases whose words belong together, by how often they and their parts occur.

Counting. Only phrases with a minimum count matter, and so do only those whose parts have it too. Passes over the texts
therefore count ever longer phrases, each pass only those whose shorter parts were frequent. Each phrase is counted in one pass, by its text.
A filter of 64-bit hashes tells which parts were frequent; a shared hash can only let a phrase through. Within the stretch of text that a task
holds at once, equal hashes stand for equal phrases.

Comparing. The frequent phrases are kept in two streams: in the order of their words, where a phrase is followed by all that begin with it, and
in the order of their words read backwards, where it is followed by all that end with it. One pass in step along each stream finds
the counts of all first parts or last parts of every phrase and its most frequent extension by one word. Streams are cut into ranges
of equal size, wherever that falls; the few phrases that a range continues are handed to it. Both results are then merged in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import stage
from ledgerhouse.llm.textscan import mix, runs, spans

#: Bytes that end a piece of text, and those between words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"
#: Bytes looked at together; a longer piece without any break is looked at whole.
BLOCK_BYTES = 1 << 18
#: Phrases, and bytes of them, that a task holds before it passes their counts on, and phrases that it passes on at once.
HELD_HASHES = 1 << 18
HELD_BYTES = 1 << 24
HELD_PHRASES = 100_000
#: Largest filter of frequent phrases sent to every executor, in bits. A fuller filter lets more phrases through to the exact count.
FILTER_BITS = 1 << 30
#: Phrases whose texts are copied in one step.
COPIED = 1 << 15
#: Phrases in a range of a stream.
RANGE = 200_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.isin(np.arange(256), list(BREAKS))
_OUTSIDE = _BREAK | np.isin(np.arange(256), list(GAPS))


@dataclass
class Block:
    """Words of a stretch of texts: where they begin and end in ``text``, their piece, group and hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    groups: np.ndarray
    hashes: np.ndarray

    def phrases(self, words: int) -> np.ndarray:
        """The first word of every phrase of ``words`` words within one piece."""
        last = len(self.pieces) - words + 1
        return np.flatnonzero(self.pieces[:last] == self.pieces[words - 1 :]) if last > 0 else np.empty(0, np.int64)

    def texts(self, words: int, at: np.ndarray) -> pa.Array:
        """The phrases of ``words`` words that begin at the given words, with one space between words."""
        sizes = self.ends - self.starts
        heads = np.cumsum(sizes + 1) - sizes - 1
        inside = np.ones(int((sizes + 1).sum()), bool)
        inside[heads + sizes] = False
        joined = np.full(len(inside), ord(" "), np.uint8)
        joined[inside] = self.text[~_OUTSIDE[self.text]]
        begin, last = heads[at], at + words - 1
        length = heads[last] + sizes[last] - begin
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = np.empty(offsets[-1], np.uint8)
        for i in range(0, len(at), COPIED):
            part = slice(i, i + COPIED)
            low, high = offsets[i], offsets[min(i + COPIED, len(at))]
            data[low:high] = joined[np.repeat(begin[part] - offsets[:-1][part], length[part]) + np.arange(low, high)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def blocks(texts: pa.Array, groups: np.ndarray) -> Iterator[Block]:
    """Scan a column of texts. ``groups`` has a number for each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    heads = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[heads[0] : heads[-1]]
    heads = heads - heads[0]
    begin = 0
    while begin < len(data):
        end, size = begin, BLOCK_BYTES
        while end == begin:  # cut after the last break or text within reach
            limit = min(begin + size, len(data))
            breaks = np.flatnonzero(_BREAK[data[begin:limit]])
            end = max(int(heads[np.searchsorted(heads, limit, "right") - 1]), begin + int(breaks[-1]) + 1 if len(breaks) else 0, begin)
            size *= 2
        text = _LOWER[data[begin:end]]
        new = np.zeros(len(text) + 1, bool)
        new[heads[(heads >= begin) & (heads <= end)] - begin] = True
        new[[0, -1]] = True
        outside = np.concatenate([[True], _OUTSIDE[text], [True]])
        starts = np.flatnonzero(~outside[1:-1] & (outside[:-2] | new[:-1]))
        ends = np.flatnonzero(~outside[1:-1] & (outside[2:] | new[1:])) + 1
        pieces = np.cumsum(_BREAK[text] | new[:-1])[starts]
        at = np.searchsorted(heads, starts + begin, "right") - 1
        yield Block(text, starts, ends, pieces, groups[at], spans(text.astype(np.uint64), starts, ends))
        begin = end


class Filter:
    """Hashes that may be frequent: all that are, and about one in 250 others. Each sets two bits."""

    def __init__(self, frequent: DataFrame):
        """From a table with a column ``h``."""
        self.width = min(max(20, (32 * frequent.count()).bit_length()), FILTER_BITS.bit_length() - 1)
        high, low = F.shiftrightunsigned("h", 64 - self.width), F.col("h").bitwiseAND(F.lit((1 << self.width) - 1))
        bits = frequent.select(F.explode(F.array(high + 1, low + 1)).alias("at"))
        parts = bits.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        joined = np.zeros((1 << self.width) // 8, np.uint8)
        for r in parts.toLocalIterator():
            joined[(r.part - 1) * 4096 : r.part * 4096] = np.frombuffer(r.bits, np.uint8)
        self.bits = frequent.sparkSession.sparkContext.broadcast(joined)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), np.uint8)
        for at in hashes >> np.uint64(64 - self.width), hashes & np.uint64((1 << self.width) - 1):
            found &= self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)
        return found.astype(bool)


def _hashes(block: Block, words: int, at: np.ndarray) -> np.ndarray:
    """Hashes of phrases, different for each group and length."""
    return mix(runs(block.hashes, words)[at] ^ mix(block.groups[at] + np.uint64(words)))


def _candidates(block: Block, words: int, filters: dict[int, Filter]) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the phrases of ``words`` words both of whose shorter parts may be frequent."""
    at = block.phrases(words)
    if words - 1 in filters and len(at):
        shorter = np.zeros(len(block.hashes) + 1, bool)
        parts = block.phrases(words - 1)
        shorter[parts] = filters[words - 1].passes(_hashes(block, words - 1, parts))
        at = at[shorter[at] & shorter[at + 1]]
    return at, _hashes(block, words, at) if len(at) else np.empty(0, np.uint64)


def _group_numbers(groups: pa.Array) -> np.ndarray:
    codes, values = pd.factorize(groups.to_pandas())
    numbers = [spans(np.frombuffer(v.encode(), np.uint8).astype(np.uint64), np.array([0]), np.array([len(v.encode())]))[0] for v in values]
    return np.array(numbers, np.uint64)[codes]


def _hash_phrases(words: int):
    """A function that gives the hash of each phrase of ``words`` words; others are left out."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in blocks(rows["phrase"], _group_numbers(rows["grp"])):
                at = block.phrases(words)
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(_hashes(block, words, at).view(np.int64))], ["h"])

    return hashed


def _count_phrases(lengths: list[int], filters: dict[int, Filter]):
    """A function that counts phrases of the given lengths, and with single words all words of a group under an empty phrase."""

    def rows_of(groups: pa.Array, phrases: pa.Array, f: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(f), HELD_PHRASES):
            part = slice(i, i + HELD_PHRASES)
            yield pa.RecordBatch.from_arrays([groups[part], phrases[part].cast(pa.string()), pa.array(f[part])], ["grp", "phrase", "f"])

    def merged(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, counts, groups, phrases = zip(*held)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        first = pa.array(order[begins])
        yield from rows_of(pa.concat_arrays(groups).take(first), pa.concat_arrays(phrases).take(first), np.add.reduceat(np.concatenate(counts)[order], begins))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, taken = [], 0, 0
        for rows in batches:
            numbers = _group_numbers(rows["grp"])
            known, at = np.unique(numbers, return_index=True)
            names = rows["grp"].take(pa.array(at))
            for block in blocks(rows["text"], numbers):
                if 1 in lengths:
                    groups, n = np.unique(block.groups, return_counts=True)
                    yield from rows_of(names.take(pa.array(np.searchsorted(known, groups))), pa.array([""] * len(n), pa.large_string()), n)
                for words in lengths:
                    at, hashes = _candidates(block, words, filters)
                    if not len(at):
                        continue
                    hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
                    at = at[first]
                    phrases = block.texts(words, at)
                    held.append((hashes, n, names.take(pa.array(np.searchsorted(known, block.groups[at]))), phrases))
                    size, taken = size + len(at), taken + phrases.nbytes
                if size >= HELD_HASHES or taken >= HELD_BYTES:
                    yield from merged(held)
                    held, size, taken = [], 0, 0
        if held:
            yield from merged(held)

    return count


def phrase_counts(docs: DataFrame, longest: int, least: int, text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur at least ``least`` times in a group: ``grp``, ``phrase``, ``f``.

    Words are runs of anything but spaces, tabs and breaks, with A-Z in lower case. Phrases don't reach over a break.
    The row with an empty phrase counts all words of the group.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("text <> ''")
    filters: dict[int, Filter] = {}
    counted = []
    for lengths in [[1, 2][:longest], *([n] for n in range(3, longest + 1))]:
        phrases = texts.mapInArrow(_count_phrases(lengths, filters), "grp string, phrase string, f bigint")
        phrases = phrases.groupBy("grp", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))
        counted.append(stage(phrases, "phrases"))
        if lengths[-1] < longest:
            filters[lengths[-1]] = Filter(stage(counted[-1].mapInArrow(_hash_phrases(lengths[-1]), "h bigint"), "phrase-hashes"))
    return reduce(DataFrame.unionByName, counted)


def _along(stream: pd.DataFrame) -> pd.DataFrame:
    """Walk a range of a stream. Every phrase learns the counts of those it continues, and each of these its best extension."""
    rows = sorted(zip(stream.grp, map(tuple, stream.path), stream.f, stream.handed))
    parts, extension, above = [], [0] * len(rows), []
    for i, (group, path, count, _) in enumerate(rows):
        while above and (rows[above[-1]][0] != group or rows[above[-1]][1] != path[: len(rows[above[-1]][1])]):
            above.pop()
        parts.append([rows[a][2] for a in above])
        if above:
            extension[above[-1]] = max(extension[above[-1]], count)
        above.append(i)
    out = pd.DataFrame(rows, columns=["grp", "path", "f", "handed"]).assign(parts=parts, extension=extension)
    out.loc[out.handed, "parts"] = None
    return out.drop(columns="handed")


def continued_counts(phrases: DataFrame, backwards: bool = False) -> DataFrame:
    """For each phrase the counts of the phrases it continues, shortest first, and that of its best extension by one word (0: none).

    ``phrases`` has ``grp``, ``words`` and ``f``, and holds every part of each phrase. Read ``backwards``, a phrase continues its last words
    and is extended to the left. A phrase whose extensions fill several ranges comes back once for each, with ``parts`` in one row only.
    """
    path = F.reverse("words") if backwards else F.col("words")
    stream = phrases.select("grp", path.alias("path"), "f").repartitionByRange(max(1, phrases.count() // RANGE), "grp", "path")
    stream = stage(stream.select("*", F.spark_partition_id().alias("part")), "stream")
    first = stream.groupBy("part").agg(F.min(F.struct("grp", "path")).alias("first")).where("size(first.path) > 1")
    begun = F.expr("explode(transform(sequence(1, size(first.path) - 1), n -> slice(first.path, 1, n)))")
    # fewer rows for each range than its first phrase has words
    begun = F.broadcast(first.select("part", "first.grp", begun.alias("path")))
    handed = stream.drop("part").join(begun, ["grp", "path"]).withColumn("handed", F.lit(True))
    walked = stream.withColumn("handed", F.lit(False)).unionByName(handed).groupBy("part").applyInPandas(
        _along, "grp string, path array<string>, f bigint, parts array<bigint>, extension bigint"
    )
    return walked.withColumn("path", F.reverse("path") if backwards else F.col("path")).withColumnRenamed("path", "words")


def find_collocations(
    docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, text_col: str = "text", group_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each group whose words most rarely occur apart.

    A phrase of ``a`` occurrences is cut in two at each place; with ``l`` and ``r`` occurrences of the parts it scores
    ``floor(2000000 * a / (l + r))``, and the lowest cut counts, of equal ones the first. A phrase goes if a longer one that contains it
    occurs at least ``covered`` percent as often. Ties go to the more frequent phrase, then by its text.

    Returns the group, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the group) and ``score``. A null group is
    ``und``; null and empty texts have no words; repeated rows count each time; an empty table gives no rows.
    """
    counted = phrase_counts(docs, longest, least, text_col, group_col)
    totals = counted.where("phrase = ''").select("grp", F.col("f").alias("n"))
    phrases = counted.where("phrase <> ''").select("grp", F.split("phrase", " ").alias("words"), "f")
    heads = continued_counts(phrases).withColumnRenamed("parts", "heads")
    tails = continued_counts(phrases, backwards=True).withColumnRenamed("parts", "tails")
    merged = heads.unionByName(tails, allowMissingColumns=True).repartitionByRange("grp", "words").groupBy("grp", "words").agg(
        F.max("f").alias("a"), F.max("heads").alias("heads"), F.max("tails").alias("tails"), F.max("extension").alias("extension")
    )
    kept = merged.where((F.size("words") > 1) & (F.col("extension").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered))
    cuts = F.expr("""
        transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', 2000000 * cast(a as decimal(20,0)) div (cast(heads[k - 1] as decimal(20,0)) + tails[size(words) - k - 1]),
            'k', k, 'l', heads[k - 1], 'r', tails[size(words) - k - 1]))
    """)
    scored = kept.select("grp", F.array_join("words", " ").alias("phrase"), "a", F.array_min(cuts).alias("cut"))
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "grp").select(F.col("grp").alias(group_col), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
