"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before kept, and
the folder of the source tables. It returns documents with the same columns; the last one
returns the index of the token files it wrote. ``run`` applies them to the table
``documents``, writing what each stage returns as Parquet for the next one to read, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import decontaminate, mixing, near_duplicates, quality, token_files
from playmart.session import scratch_path
from playmart.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, repetitive or unlike others of their language and source."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to record files."""
    return token_files.encoded_documents(docs, token_files.word_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
