"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents that go on. What a
stage returns is written as Parquet and read again before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.decontaminate import drop_contaminated
from ledgerhouse.llm.jobs import SOURCE_WEIGHTS
from ledgerhouse.llm.language_id import drop_unknown_languages
from ledgerhouse.llm.line_dedup import drop_boilerplate
from ledgerhouse.llm.mixing import keep_mixed
from ledgerhouse.llm.near_dedup import keep_one
from ledgerhouse.llm.staging import stage


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents in no recognisable language."""
    return drop_unknown_languages(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines out that a source repeats on many documents."""
    return drop_boilerplate(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so that each source gets its share; ``taken`` says how many words."""
    return keep_mixed(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Send all documents of a folder through all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), name)
    return docs
