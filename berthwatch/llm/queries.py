"""The corpus operators applied to a folder of tables, one function per query.

The folder holds one Parquet file or folder per table: documents (doc_id, text, lang, source),
benchmark (item_id, text), embeddings (vec_id, embedding).  Every function takes a SparkSession
and the folder, covers the whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwatch.llm import (
    decontaminate,
    language,
    maxent,
    mixing,
    secrets,
    simhash,
    substrings,
    topk,
    whitening,
    wordpiece,
)
from berthwatch.llm.tables import saved, table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    docs = table(spark, folder, "documents")
    sized = saved(
        docs.select(
            "doc_id", "source", mixing.word_count("text").alias("size"),
            mixing.block_of(1024, "doc_id", "text"),
        ),
        "document-sizes",
    )
    same = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block"))
    return sized.join(mixing.plan(sized), same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
        "source", "shards",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside an occurrence of a 10-word benchmark window, and the items hit."""
    found = decontaminate.find_overlaps(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    hit = F.aggregate(
        "overlap.spans", F.lit(0).cast("long"), lambda n, s: n + (s["after_last"] - s["first"])
    )
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets left in documents: the word before, the secret and the forest's probability."""
    model = secrets.train(secrets.example_findings(spark))
    return secrets.find_secrets(table(spark, folder, "documents"), model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    own_part = language.held_out("doc_id", 5, 0)
    model = language.learn(docs.where(~own_part))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        own_part.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.margin").alias("score"),
        "language.accepted",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document holds too, as byte positions in the text."""
    return substrings.repeated_passages(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a maximum-entropy model and by word counts alone.

    Both learn from the six sevenths of documents that are not held out.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = language.held_out("doc_id", 7, 2)
    return maxent.train_and_score(docs, ~held_out).withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector, among all other vectors."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantised("embedding").alias("vector")
    )
    return topk.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document.

    ``vocabulary`` is a SentencePiece model file, by default the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = wordpiece.count_tokens(docs, *wordpiece.read_pieces(path), **wordpiece.read_fallbacks(path))
    return counted.select("doc_id", "tokens.*")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place on the four leading components, each scaled to a variance of one.

    One row per vector and component, with the component's share of the variance (explained), the
    vector's exact distance from the mean (deviation) and how far the result is from white at most.
    """
    rows = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantised("embedding").alias("vector")
    )
    model = whitening.fit(rows, components=4)
    shares = (model.values / model.trace).tolist() if model else []
    return (
        whitening.whiten(rows, model)
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("at") + 1).alias("component"),
            F.lit(model.n if model else 0).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "at").alias("explained"),
            F.lit(model.identity_error if model else 0.0).alias("identity_error"),
        )
    )
