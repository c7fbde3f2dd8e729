"""Corpus queries: each applies one operator to whole tables of a folder.

Every function takes (spark, tables_dir) and returns compact, comparable
columns (ids, counts, digests) derived from the operator's real output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.clustering import cluster_vectors
from churnscope.llm.decontaminate import find_benchmark_text
from churnscope.llm.fill_in_middle import fill_in_middle, restore
from churnscope.llm.language_id import held_out, identify_language, train_network
from churnscope.llm.licenses import scan_licenses
from churnscope.llm.line_dedup import dedup_lines
from churnscope.llm.mixing import mix_sources
from churnscope.llm.near_dedup import near_duplicate_groups
from churnscope.llm.personal_data import KINDS, find_personal_data
from churnscope.llm.quality_rules import judge_quality
from churnscope.llm.substring_dedup import drop_repeated_passages
from churnscope.llm.texts import sha256_of_text
from churnscope.llm.url_filter import filter_urls


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document and a digest of the text that stays."""
    docs = dedup_lines(read(spark, tables_dir, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", sha256_of_text(F.col("text")).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document shares with benchmark items, and which items."""
    found = find_benchmark_text(read(spark, tables_dir, "documents", "doc_id", "text"),
                                read(spark, tables_dir, "benchmark", "item_id", "text"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        sha256_of_text(F.array_join("item_ids", ",")).alias("items_sha256"), "contaminated")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the verdict on each document."""
    docs = judge_quality(read(spark, tables_dir, "documents", "doc_id", "text", "source"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "n_left")


# Phrases of the compact licence report; the scan itself looks for more.
REPORTED_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the main licence phrases, all labels and the reuse score of each document."""
    found = scan_licenses(read(spark, tables_dir, "documents", "doc_id", "text"), carry=["doc_id"])
    main = F.filter(F.arrays_zip("phrase_starts", "phrases"), lambda x: x["phrases"].isin(*REPORTED_PHRASES))
    label = F.create_map(*[F.lit(x) for pair in REPORTED_PHRASES.items() for x in pair])
    found = found.withColumn("main", main)
    return found.select(
        "doc_id", "n_words", F.size("main").cast("long").alias("n_base"),
        F.array_min("main.phrase_starts").alias("first_word"), F.array_max("main.phrase_starts").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("main", lambda x: label[x["phrases"]]))), ",")
        .alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is the group's first."""
    return near_duplicate_groups(read(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds them, and a digest of the rest."""
    docs = drop_repeated_passages(read(spark, tables_dir, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", sha256_of_text(F.col("text")).alias("kept_sha256"))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, learnt from the documents that are not held out."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    network = train_network(docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    found = identify_language(docs.select("doc_id", "text"), network, carry=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


# Target mix of a general corpus: long texts first, half of each class in English, sources alike.
# Texts without a language and those in any other language share one small weight beside the named ones.
LENGTH_CLASSES = {"long": 0.5, "medium": 0.35, "short": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGES = 0.02


def length_class(text: Column) -> Column:
    """The domain of a document by its length: long, medium or short."""
    size = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(size >= 6000, "long").when(size >= 1000, "medium").otherwise("short")


def corpus_mix(docs: DataFrame) -> DataFrame:
    """Documents chosen for the target mix of length class, language and source."""
    weights = {(d,): w for d, w in LENGTH_CLASSES.items()}
    weights |= {(d, x): w for d in LENGTH_CLASSES for x, w in LANGUAGE_WEIGHTS.items()}
    levels = {"domain": length_class(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, weights, others={(d,): OTHER_LANGUAGES for d in LENGTH_CLASSES})


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the target mix and how often each is read."""
    return corpus_mix(read(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")).select(
        "doc_id", "leaf", "copies")


# Crawl rules by host and path prefix; the longest fitting rule decides.
CRAWL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
               "net/fr/": "block"}


def littered_pages(pages: DataFrame, min_runs: int = 3) -> DataFrame:
    """Pages that carry several runs of symbols such as ``***`` or ``%%%``: keyword litter."""
    runs = F.regexp_count("html", F.lit(r"[*]{3}|%{3}|#{3}|\|{3}"))
    return pages.filter(runs >= min_runs).select("url")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl verdict on each page: the longest fitting rule's, else by the list of littered pages."""
    return filter_urls(read(spark, tables_dir, "pages", "page_id", "url"), CRAWL_RULES,
                       littered_pages(read(spark, tables_dir, "pages", "url", "html"))).select(
        "page_id", "host", "path", "rule", "verdict")


def centroid_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector, its distance, and how tight clusters are."""
    members, centroids = cluster_vectors(read(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    total = centroids.agg(F.try_sum("inertia").alias("inertia"))
    described = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"),
                                 sha256_of_text(numbers).alias("centroid_sha256"))
    return members.join(F.broadcast(described), "cluster").join(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, with digests of the text and its restoration."""
    docs = fill_in_middle(read(spark, tables_dir, "documents", "doc_id", "text"), carry=["doc_id"])
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       sha256_of_text(F.col("output")).alias("output_sha256"),
                       sha256_of_text(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in each document, by fixed forms and by learnt contexts."""
    docs = find_personal_data(read(spark, tables_dir, "documents", "doc_id", "text"), carry=["doc_id"])
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("base_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return docs.select("doc_id", *counts, sha256_of_text(listed("base_spans")).alias("base_sha256"),
                       listed("spans").alias("spans"))
