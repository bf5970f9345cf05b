"""Near-duplicate documents by Order MinHash and banded alignment.

A document is seen as its runs of five words, each labelled with how often it has
occurred before, so a repeated run counts each time. For each of several random
orders, the two runs that come first are kept in the order of the text; documents
that agree on such a pair are compared. Unlike MinHash, moved passages lower the
chance to agree, so the sketch follows edit similarity.

The comparison aligns the two documents: the longest chain of common runs in the
same order in both, no run shifted by more than the band. Similarity is the number of
words in that chain over the number of words in both documents, aligned ones counted
once. So one changed word costs little more than itself, not all five runs it stands in.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.components import connected_components
from ledgerhouse.llm.staging import hint_if_small, stage
from ledgerhouse.llm.textscan import chunks, mix, scan, windows

RUN_WORDS = 5
SIMILARITY = 0.8
#: Random orders. With one word in twenty changed, two documents share 0.63 of their runs and agree on
#: one pair with chance 0.4, on none of 10 with 0.006.
SKETCHES = 10
#: Documents of a group that one task compares at once, and how many of its documents every such block has.
BLOCK = 400
HUBS = 20
#: A set of exact copies with more than this part (one in ...) of all documents is not shuffled to one task.
HOT_SHARE = 1000


def labelled_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word runs of each text, different for each occurrence, and where each text begins."""
    runs, first = windows(scan(texts), RUN_WORDS)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    keys = runs ^ mix(text + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], np.diff(keys[order]) == 0])
    at = np.arange(len(order))
    before = np.zeros(len(order), np.uint64)
    before[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return mix(runs + before * np.uint64(0x9E3779B97F4A7C15)), first


def _sketches(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row for each text that has runs: for each random order, the hash of its two first runs in text order."""
    begin, sizes = first[:-1], np.diff(first)
    out = np.empty((len(begin), SKETCHES), np.uint64)
    for k in range(SKETCHES):
        rank = mix(runs ^ mix(np.array([k + 1], np.uint64)))
        found = []
        for _ in range(2):
            least = np.minimum.reduceat(rank, begin)
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            at = at[np.unique(np.searchsorted(first, at, "right"), return_index=True)[1]]
            found.append(at)
            rank[at] = np.uint64(0xFFFFFFFFFFFFFFFF)
        early, late = np.minimum(*found), np.maximum(*found)
        out[:, k] = mix(runs[early] * np.uint64(3) + mix(runs[late] + np.uint64(k)))
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for a, b, part in chunks(texts):
            runs, first = labelled_runs(part)
            has = np.flatnonzero(np.diff(first))
            if not len(has):
                continue
            begin = np.append(first[:-1][has], first[-1])
            # two sums over all runs and their places: equal only for equal sequences of words
            place = np.arange(len(runs), dtype=np.uint64) - np.repeat(begin[:-1], np.diff(begin)).astype(np.uint64)
            whole = [np.add.reduceat(mix(runs ^ mix(place + np.uint64(s))), begin[:-1]) for s in (1, 1 << 40)]
            rows = pa.array(_sketches(runs, begin).view(np.int64).ravel())
            yield pa.record_batch(
                [
                    ids.slice(a, b - a).take(pa.array(has)),
                    pa.array(whole[0].view(np.int64)),
                    pa.array(whole[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1) * SKETCHES, pa.int32()), rows),
                ],
                ["id", "h1", "h2", "sketches"],
            )


def _chain(place: np.ndarray) -> np.ndarray:
    """Where the longest ascending part of ``place`` stands."""
    if np.all(np.diff(place) > 0):
        return np.arange(len(place))
    ends: list[int] = []
    at: list[int] = []
    before = []
    for i, x in enumerate(place.tolist()):
        k = bisect_left(ends, x)
        before.append(at[k - 1] if k else -1)
        ends[k : k + 1], at[k : k + 1] = [x], [i]
    i, chain = at[-1], []
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def alignment_similarity(place: np.ndarray, there: np.ndarray, sizes: tuple[int, int], least: float = SIMILARITY) -> float:
    """Share of words that two documents have in common runs in the same order.

    Common run ``i`` is at ``place[i]`` in one document and at ``there[i]``, ascending,
    in the other; ``sizes`` are their numbers of runs. The band is as wide as runs can
    shift between documents of similarity ``least``, so nothing at or above it is missed.
    """
    near = np.abs(place - there) <= np.ceil((1 / least - 1) * (max(sizes) + RUN_WORDS - 1))
    place, there = place[near], there[near]
    if not len(place):
        return 0.0
    chain = _chain(place)
    # runs that overlap share words
    words = min(RUN_WORDS + int(np.minimum(np.diff(at[chain]), RUN_WORDS).sum()) for at in (place, there))
    return words / (sum(sizes) + 2 * (RUN_WORDS - 1) - words)


def _links(ids: list, runs: list[np.ndarray], least: float, kinds: np.ndarray | None = None) -> list[tuple]:
    """Links that join what is similar, directly or through others, to the first of its kind.

    Each document reached is compared with all that aren't reached yet, so no
    similar pair is left apart and pairs within a kind are not all compared.
    ``kinds`` numbers kinds that are known already; documents of one kind need no link.
    """
    sizes = np.array([len(r) for r in runs])
    words = sizes + RUN_WORDS - 1
    first = np.concatenate([[0], np.cumsum(words)])
    found = np.unique(np.concatenate(runs), return_inverse=True)[1]
    # one place for each word: the run that begins there, or none at the last four
    codes = np.full(first[-1], len(found))
    codes[np.arange(len(found)) + np.repeat(np.arange(len(ids)) * (RUN_WORDS - 1), sizes)] = found
    place = np.full(len(found) + 1, -1)  # of each run in the document that others are compared with
    waits = np.ones(len(ids), bool)
    left, held, begin = np.arange(len(ids)), codes, first  # documents to compare with, and their runs
    links = []

    def reach(found: np.ndarray) -> list[int]:
        if kinds is not None:
            found = np.flatnonzero(waits & np.isin(kinds, kinds[found]))
        waits[found] = False
        return found.tolist()

    for root in range(len(ids)):
        queue = reach(np.array([root])) if waits[root] else []
        while queue and waits.any():
            a = queue.pop()
            if waits.sum() * 2 < len(left):
                left = np.flatnonzero(waits)
                held = np.concatenate([codes[first[b] : first[b + 1]] for b in left])
                begin = np.concatenate([[0], np.cumsum(words[left])])
            own = codes[first[a] : first[a] + sizes[a]]
            place[own] = np.arange(len(own))
            hits = place[held] >= 0
            common = hits.copy()  # words within a common run
            for k in range(1, RUN_WORDS):
                common[k:] |= hits[:-k]
            common = np.add.reduceat(common, begin[:-1], dtype=np.int64)
            hit = []
            for b in left[waits[left] & (common >= least * (words[a] + words[left] - common))]:
                at = place[codes[first[b] : first[b + 1]]]
                there = np.flatnonzero(at >= 0)
                if alignment_similarity(at[there], there, (sizes[a], sizes[b]), least) >= least:
                    hit.append(b)
            place[own] = -1
            if hit:
                links += [(ids[a], ids[b]) for b in hit]
                queue += reach(np.array(hit))
    return links


def _compare(least: float):
    def block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("id").sort_values("id")
        runs = [np.frombuffer(r, np.uint64) for r in pdf.runs]
        kinds = pd.factorize(pdf.kind)[0] if pdf.kind.notna().all() else None
        return pd.DataFrame(_links(pdf.id.tolist(), runs, least, kinds), columns=["a", "b"])

    return block


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, part in chunks(batch.column(1)):
            runs, first = labelled_runs(part)
            data = [runs[first[i] : first[i + 1]].tobytes() for i in range(len(part))]
            yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(data, pa.binary())], ["id", "runs"])


def _similar(members: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Links found in each block of ``members`` (bucket, block, id, kind)."""
    kind = runs.schema["id"].dataType.simpleString()
    return (
        members.join(runs, "id")
        .groupBy("bucket", "block")
        .applyInPandas(_compare(least), f"a {kind}, b {kind}")
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every document.

    Returns one row per different id: the id, ``class_id`` (the least id of all documents
    tied to it by copies and similar pairs) and ``class_size``. Documents whose text is
    null or has no word are a class each. Texts that differ only in case, spaces and
    punctuation are copies. Rows that repeat an id and its text count once. Rows with a
    null id take no part.

    Copies are first put together; only one document of each set of copies is compared.
    Groups that agree on a sketch are compared in blocks that share some documents.
    In groups of several blocks, whatever has not joined the group's largest class is
    then compared with the whole group, so large groups lose no link either.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = source.schema["id"].dataType.simpleString()
    sketched = stage(
        source.mapInArrow(_sketch_batches, f"id {kind}, h1 bigint, h2 bigint, sketches array<bigint>"), "sketches"
    )
    sets = stage(sketched.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "copied")
    hot = F.col("n") > sketched.count() / HOT_SHARE
    hot_sets, keys = F.broadcast(sets.where(hot)), ["h1", "h2"]  # fewer than HOT_SHARE rows
    copies = sketched.join(hot_sets, keys).select("id", "first").unionByName(
        sketched.join(hot_sets, keys, "left_anti").join(sets.where(~hot), keys).select("id", "first")
    )
    copies = stage(copies.where("id <> first").distinct(), "copies")

    buckets = (
        sketched.join(copies.select("id"), "id", "left_anti")
        .select("id", F.posexplode("sketches").alias("order", "sketch"))
        .select("id", F.xxhash64("order", "sketch").alias("bucket"))
        .distinct()
    )
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stage(buckets.join(shared, "bucket"), "buckets")
    wanted = stage(buckets.select("id").distinct(), "compared")
    runs = stage(
        source.join(hint_if_small(wanted, 16), "id", "left_semi").mapInArrow(_run_batches, f"id {kind}, runs binary"), "runs"
    )

    # a hash deals a large group out; its documents with the lowest hashes go to all blocks
    blocks = F.ceil(F.col("n") / BLOCK)
    place = F.pmod(F.xxhash64("id", "bucket"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    members = buckets.select("bucket", "id", "n", blocks.alias("blocks"), place.alias("place"))
    dealt = members.select(
        "bucket",
        F.explode(
            F.when((F.col("blocks") > 1) & (F.col("place") * F.col("n") < HUBS), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
                F.array(F.floor(F.col("place") * F.col("blocks")))
            )
        ).alias("block"),
        "id",
        F.lit(None).cast("bigint").alias("kind"),
    )
    links = stage(_similar(dealt, runs, similarity), "similar")

    large = members.where("blocks > 1")
    if large.head(1):
        links = links.unionByName(stage(_rest(large, links, runs, similarity), "similar"))
    ties = links.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    classes = stage(connected_components(ties), "classes")
    sized = classes.join(classes.groupBy("component").agg(F.count("*").alias("size")), "component")
    return (
        source.select("id").distinct()
        .join(sized, F.col("id") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("component", "id").alias("class_id"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("class_size"),
        )
    )


def _rest(large: DataFrame, links: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Compare what stands outside the largest class of each large group with the whole group."""
    classes = connected_components(links)
    known = stage(
        large.join(classes, F.col("id") == F.col("node"), "left").select(
            "bucket", "id", "place", "blocks", F.coalesce("component", "id").alias("class")
        ),
        "known",
    )
    sizes = known.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("m"), F.sum("n").alias("all"))
    main = main.select("bucket", F.col("m.class").alias("main"), (F.col("all") - F.col("m.n")).alias("outside")).where("outside > 0")
    parts = F.ceil(F.col("outside") / BLOCK)
    known = known.join(main, "bucket").withColumn("parts", parts)
    code = F.xxhash64("class").alias("kind")
    # every part of the rest meets every block of the group
    part = F.floor(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20)) * F.col("parts"))
    rest = known.where("class <> main").select(
        "bucket", "id", code, part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at")
    )
    group = known.select(
        "bucket", "id", code, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.floor(F.col("place") * F.col("blocks")).alias("at"),
    )
    pairs = rest.unionByName(group).select("bucket", F.struct("part", "at").alias("block"), "id", "kind")
    return _similar(pairs, runs, least)


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, the document with the least id stays.

    Rows with a null id stay. Columns are those of ``docs``.
    """
    classes = near_duplicates(docs, id_col, text_col)
    drop = stage(classes.where(F.col(id_col) != F.col("class_id")).select(id_col), "duplicates")
    return docs.join(hint_if_small(drop, 16), id_col, "left_anti").select(docs.columns)
