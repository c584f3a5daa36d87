"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the columns of the documents table; the last returns token ids. ``run`` writes every stage's result
as Parquet in a folder of its own, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from assetlens.llm.frames import free_name
from assetlens.session import run_store
from assetlens.sources.tables import read_table

#: A text that shares fewer of its trigrams with every language is no text in any of them.
LEAST_LANGUAGE_SCORE = 0.2


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in one of the languages that the labelled documents are in."""
    return language_id.drop_unidentified(docs, language_id.fit_language_filters(docs), LEAST_LANGUAGE_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; no document goes."""
    return line_dedup.drop_repeated_lines(docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and their byte offsets, with ``decodes``: do the ids give back the text?"""
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.default_ranks())
    tokens = free_name(docs, "tokens")
    ids = F.col(tokens)["ids"]
    return byte_bpe.with_tokens(docs, vocabulary, into=tokens).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        F.size(ids).cast("long").alias("n_tokens"),
        ids.alias("token_ids"),
        F.col(tokens)["offsets"].alias("token_offsets"),
        (byte_bpe.decoded(vocabulary, ids) == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmarks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the last one's result."""
    folder = run_store(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
