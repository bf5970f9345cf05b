"""A training mix: how many words to take from every document so that each source gets its share.

Documents may belong to several sources. They are summed up by the set of sources
they belong to, and a minimum-cost flow sends the words of each set to the quotas of
its sources. The first copy of a document is free, and each further copy costs more
than the one before, so text is repeated only where a quota can't be met otherwise,
and then as evenly as possible.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import fresh, stage

MOST_COPIES = 3
#: A set's documents are dealt into so many parts by a seeded hash; only one part has to be put in order.
PARTS = 1024


class Mix(NamedTuple):
    """``documents``: id, sources, size, taken. ``sources``: source, source_size, target, taken."""

    documents: DataFrame
    sources: DataFrame


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: dict[str | None, int], weights: list[float], most_copies: int = MOST_COPIES) -> dict[str | None, float]:
    """Split the sum of all sizes among the sources by weight, none above ``most_copies`` times its size.

    Sources are taken in the order of their code points, null last, and ``weights`` repeat
    along them. What a source can't use is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and left * weight[s] / total > most_copies * sizes[s]]
        if not full:
            out |= {s: left * weight[s] / total for s in open_}
            break
        out |= {s: float(most_copies * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= set(full)
    return out


def route(sets: list[tuple[tuple, int]], quotas: dict[str | None, int], most_copies: int = MOST_COPIES) -> list[dict]:
    """Words that each set of sources sends to each of its sources, as much as quotas allow at the least cost.

    ``sets`` are (sources, words). All first copies are sent before any second one, and
    so on: every path has the cost of the copy it starts from, so this order always
    follows the cheapest path. A path may move words that another set sent to a source
    to another of that set's sources.
    """
    flow: list[dict] = [dict.fromkeys(members, 0) for members, _ in sets]
    room = dict(quotas)
    senders: dict = {s: set() for s in quotas}
    for _ in range(most_copies):
        for start, (_, words) in enumerate(sets):
            while words:
                came: dict = {s: (start, None) for s in flow[start]}
                queue = deque(came)
                while queue and not room[queue[0]]:
                    full = queue.popleft()
                    for other in senders[full]:
                        for s in flow[other]:
                            if s not in came:
                                came[s] = (other, full)
                                queue.append(s)
                if not queue:
                    break
                path, s = [], queue[0]
                while s is not None or not path:
                    sender, before = came[s]
                    path.append((sender, s, before))
                    if sender == start and before is None:
                        break
                    s = before
                # the last step of the path starts at the set itself; the others move words of other sets
                amount = min([words, room[queue[0]], *(flow[i][full] for i, _, full in path[:-1])])
                for i, to, full in path:
                    flow[i][to] += amount
                    senders[to].add(i)
                for i, _, full in path[:-1]:
                    flow[i][full] -= amount
                    if not flow[i][full]:
                        senders[full].discard(i)
                room[queue[0]] -= amount
                words -= amount
    return flow


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    with_rows: bool = False,
) -> Mix:
    """Choose documents, and how many words of each, so that every source comes to its target.

    ``sources`` is an array of the sources that a document belongs to; null is a source
    too, and a document with none is never taken. ``taken`` counts words with repeats: a
    document is read again from its start until so many words have been taken. Of each set of
    sources at most one document is cut off in the middle. The choice depends on ids (texts, where an id is null) and
    ``seed`` alone. Repeated rows are documents of their own. An empty table gives an empty mix.
    ``with_rows`` adds each document's row of ``docs`` as a struct, ``row``.

    Only one row for each set of sources that occurs, and each source, comes to the driver.
    """
    spark = docs.sparkSession
    part = F.floor(F.col("rank") / ((1 << 40) // PARTS))
    rank = F.when(F.col(id_col).isNull(), F.xxhash64(text_col, F.lit(seed))).otherwise(F.xxhash64(id_col, F.lit(seed)))
    measured = [
        F.col(id_col).alias("id"),
        F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))).alias("sources"),
        word_count(F.col(text_col)).alias("size"),
        F.pmod(rank, F.lit(1 << 40)).alias("rank"),
    ]
    sized = stage(docs.select(*measured), "sized").withColumn("part", part)
    parts = stage(sized.groupBy("sources", "part").agg(F.sum("size").alias("words")), "parts")
    sets = [(tuple(r.sources), r.words) for r in parts.groupBy("sources").agg(F.sum("words").alias("words")).collect()]
    sets.sort(key=lambda x: [(s is None, s or "") for s in x[0]])
    sizes: dict = {}
    for members, words in sets:
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    aims = targets(sizes, weights, most_copies)
    flow = route(sets, {s: round(t) for s, t in aims.items()}, most_copies)

    kind = sized.schema["sources"].dataType.elementType.simpleString()
    plan = [(list(m), sum(f.values()) // words, sum(f.values()) % words) for (m, words), f in zip(sets, flow) if words]
    plan = F.broadcast(spark.createDataFrame(plan, f"set array<{kind}>, copies bigint, rest bigint"))
    cut = (
        parts.join(plan, F.col("sources") == F.col("set"))
        .withColumn("before", F.sum("words").over(Window.partitionBy("sources").orderBy("part")) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("set", "copies", F.col("part").alias("cut"), (F.col("rest") - F.col("before")).alias("rest"))
    )
    cut = stage(cut, "cuts")
    order = ["rank", "id", "size"]
    if with_rows:
        # the rows themselves are measured again, so they needn't be looked up by ids that may be null or repeated
        sized = docs.select(*measured, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("part", part)
        order.append(f"row.{text_col}")
    rows = sized.join(F.broadcast(cut), F.col("sources") == F.col("set"), "left")
    copies = F.coalesce(F.col("copies"), F.lit(0)) * F.col("size")
    whole = rows.where(F.col("cut").isNull() | (F.col("part") != F.col("cut"))).withColumn(
        "taken", copies + F.when(F.col("part") < F.col("cut"), F.col("size")).otherwise(0)
    )
    earlier = Window.partitionBy("sources").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    split = rows.where(F.col("part") == F.col("cut")).withColumn(
        "taken",
        copies + F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))),
    )
    columns = [F.col("id").alias(id_col), "sources", "size", "taken", *(["row"] if with_rows else [])]
    got = {s: sum(f.get(s, 0) for f in flow) for s in sizes}
    table = spark.createDataFrame(
        [(s, sizes[s], aims[s], got[s]) for s in sizes], f"source {kind}, source_size bigint, target double, taken bigint"
    )
    return Mix(whole.select(*columns).unionByName(split.select(*columns)), table)


def keep_mixed(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes words of, with one more column: how many (``taken``).

    Rows with a null or repeated id are documents of their own, each with its own number.
    """
    mix = mix_sources(docs, F.array(source_col), weights, id_col, text_col, with_rows=True)
    return mix.documents.where("taken > 0").select("row.*", F.col("taken").alias(fresh(docs, "taken")))
