"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but
the last keep the columns of ``documents``.  ``run`` writes every stage's
result as Parquet to shared storage and reads it back for the next, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import stored
from churnscope.llm.decontaminate import drop_contaminated
from churnscope.llm.language_id import keep_known_languages, train_network
from churnscope.llm.line_dedup import dedup_lines
from churnscope.llm.near_dedup import first_of_each_group
from churnscope.llm.queries import corpus_mix, read
from churnscope.session import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language the labelled documents teach."""
    return keep_known_languages(docs, train_network(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the lines that newer documents repeat."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return first_of_each_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark", "item_id", "text"))


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the target mix, with how often each is read."""
    return corpus_mix(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", target_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, tables_dir, "documents", "*")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage-{i + 1}")
    return docs
