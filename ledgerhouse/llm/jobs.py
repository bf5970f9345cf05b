"""Jobs over the tables of a folder: documents, labels, benchmark, pages and embeddings.

Each takes (spark, source_dir), reads ``<source_dir>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import centroids, collocations, decontaminate, language_id, line_dedup, mixing, near_dedup, piece_tokens, topk_search, toxicity, url_filter, warc
from ledgerhouse.llm.staging import new_folder

#: Sites to leave out, and parts of them to keep.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]
SOURCE_WEIGHTS = [1, 2, 3]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(_fold(4) != 2)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from documents outside the held-out third."""
    docs = _table(spark, source_dir, "documents")
    model = language_id.train_language_model(docs.where(_fold(3) != 1))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and of which."""
    return decontaminate.find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in steps of 1/256."""
    vectors = _table(spark, source_dir, "embeddings").where(_finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return topk_search.top_k(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0, 5)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives to the shared folder, and list the records read back from them."""
    folder = new_folder(spark, "archives")
    records = warc.read_warc(warc.write_warc(_table(spark, source_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many documents."""
    return line_dedup.drop_boilerplate(_table(spark, source_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = _table(spark, source_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.page_links(pages))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, source_dir, "documents"), F.array("source"), SOURCE_WEIGHTS)
    sources = F.broadcast(mix.sources.drop("taken"))
    return mix.documents.join(sources, F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model in ``TOKENIZER_DIR`` and decode it; digests of both."""
    model = piece_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = piece_tokens.encode_texts(_table(spark, source_dir, "documents").select("doc_id", "text"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"))
    return piece_tokens.decode_ids(encoded, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of 64 components, in steps of 1/64."""
    vectors = _table(spark, source_dir, "embeddings").where((F.size("embedding") == 64) & _finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(vectors.select("vec_id", whole.alias("embedding")), 16, 3, order)
    total = sum(found.inertia)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    about = [(j, inertia, total, digest) for j, (inertia, digest) in enumerate(zip(found.inertia, digests))]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.drop("computed").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most rarely occur apart."""
    found = collocations.find_collocations(_table(spark, source_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
