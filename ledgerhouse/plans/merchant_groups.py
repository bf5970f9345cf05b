"""Merchants that seem to be registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.components import linked_groups
from ledgerhouse.sources.store import TableStore

# Two names are alike if at most one character in ten differs. So names up to 29 characters differ in two at most.
SHORT = 29

# A short name with up to two characters left out (one below 18 characters; places past the end leave out nothing).
# Two names that differ in so many characters agree on one of these texts.
SHORTENED = """
flatten(transform(sequence(1, n + 1), i -> transform(sequence(if(n < 18, n + 2, i + 1), n + 2), j ->
    concat(substring(name, 1, i - 1), substring(name, i + 1, j - i - 1), substring(name, j + 1)))))"""

# A long name cut into one piece more than it may have differences, so one piece stays whole in every name like it ...
PIECES = """
transform(sequence(0, n div 9), i -> substring(name, 1 + i * n div (n div 9 + 1), (i + 1) * n div (n div 9 + 1) - i * n div (n div 9 + 1)))"""
# ... and all texts as long as a piece can be, among which it is looked up.
WINDOWS = "flatten(transform(sequence(6, 9), k -> transform(sequence(1, n - k + 1), i -> substring(name, i, k))))"


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names in one country whose edit distance is at most a tenth of the longer one's length.

    ``names`` has one row for each ``country_code`` and ``name``, and a ``node`` that stands for it; returns the nodes
    as ``a`` and ``b``. Only names that agree on a text derived from them are compared, and no similar pair is missed.
    """
    sized = names.withColumn("n", F.length("name")).where("n >= 9")

    def keyed(rows: DataFrame, texts: str, side: str) -> DataFrame:
        text = F.explode(F.array_distinct(F.expr(f"transform({texts}, t -> xxhash64(t))"))).alias("text")
        return rows.select("country_code", text, F.struct("n", "node").alias(side))

    short, long = sized.where(F.col("n") <= SHORT), sized.where(F.col("n") > SHORT - 3)
    on = ["country_code", "text"]
    near = keyed(short, SHORTENED, "x").join(keyed(short, SHORTENED, "y"), on).where("x.node < y.node")
    far = keyed(long, PIECES, "x").join(keyed(long, WINDOWS, "y"), on).where(f"y.n > {SHORT} and x.n <= y.n and x.node <> y.node")
    # Long names share many texts, so pairs are found by node alone and get their names once.
    pairs = near.unionByName(far).where("abs(x.n - y.n) <= greatest(x.n, y.n) div 10")
    pairs = pairs.select("country_code", F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sized.select("country_code", F.col("node").alias(end), F.col("name").alias(f"name_{end}")), ["country_code", end])
    return pairs.where("levenshtein(name_a, name_b, greatest(length(name_a), length(name_b)) div 10) >= 0").select("a", "b")


def duplicate_merchants(merchants: DataFrame, store: TableStore) -> DataFrame:
    """Merchants of one country under nearly the same name, directly or through others, with the least id of their group.

    Case and additional spaces don't matter; merchants without a name are left out. Merchants with exactly the same
    name are put together first, so a common name is compared once, however many merchants have it.
    """
    name = F.trim(F.regexp_replace(F.lower("merchant_name"), " +", " "))
    named = merchants.select("merchant_id", "country_code", name.alias("name")).where("name <> '' and merchant_id is not null")
    names = named.groupBy("country_code", "name").agg(F.min("merchant_id").alias("node"), F.max("merchant_id").alias("last"))
    names = store.stage(names, "merchant-names")
    members = named.join(names, ["country_code", "name"]).select("merchant_id", "node").distinct()
    members = store.stage(members, "merchants-by-name")
    # a merchant delivered under several names ties these together
    several = members.groupBy("merchant_id").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.collect_set("node").alias("all"))
    several = several.where("a <> b").select("a", F.explode("all").alias("b"))
    groups = linked_groups(similar_names(names).unionByName(several), store)
    rooted = names.join(groups, names["node"] == groups["node"], "left").select(names["node"], "last", F.coalesce("root", names["node"]).alias("root"))
    ids = rooted.groupBy("root").agg(F.min("node").alias("group_id"), F.max("last").alias("last")).where("group_id <> last")
    found = rooted.select("node", "root").distinct().join(ids, "root").select("node", "group_id")
    return members.join(found, "node").select("merchant_id", "group_id").distinct()
