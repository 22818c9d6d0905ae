"""Prepare a corpus for training: five stages from raw documents to a mixed, shuffled corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds the tables
``documents`` and ``benchmark``.  All but the last stage return the columns of ``documents``; the
mix adds the number of each row's output shard.  ``run`` writes every stage's result to the shared
folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berthwatch.llm import decontaminate, language, mixing, secrets, simhash
from berthwatch.llm.tables import saved, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; those without letters or with a narrow margin go."""
    found = language.identify(docs, language.learn(docs))
    return found.where("language.accepted").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less their benchmark passages of ten words or more; those mostly made of benchmark text go."""
    return decontaminate.decontaminate(docs, table(spark, folder, "benchmark"), max_coverage=0.5)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, tokens and keys masked."""
    return secrets.redact(docs, secrets.train(secrets.example_findings(spark)))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus mixed to the sources' weights, dealt to shards and shuffled within them."""
    return mixing.mix(docs)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("mixing sources", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
