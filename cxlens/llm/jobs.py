"""Jobs that apply the operators to the tables of a data folder.

Each takes (spark, data_dir) and returns a DataFrame; ``data_dir`` holds
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.llm import (bpe, clusters, decontamination, language_id, mixing, near_duplicates, neighbours, quality,
                        secrets, token_counts, toxicity, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents")).drop("set_key")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, with copies stored once."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by assignment."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under a SentencePiece vocabulary.

    ``model`` is the file's path; by default it lies in the folder that TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return token_counts.count_tokens(_table(spark, data_dir, "documents"), file.read())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), "id % 100 = 0")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores, learnt from four of five folds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three folds."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    items = decontamination.split_items(_table(spark, data_dir, "benchmark"))
    return decontamination.contaminated(_table(spark, data_dir, "documents"), items)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic documents with their expected severity."""
    return toxicity.toxic_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates of all documents that lift the share of smaller languages."""
    docs = _table(spark, data_dir, "documents")
    model = mixing.fit_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    return mixing.mix(docs, model).select("doc_id", "n_tokens", "domain_chances", "rate", "copies")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster around one of 40 centroids, with the distances within clusters."""
    return clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))


def document_bpe(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again: their number, and digests of ids and decoded text.

    ``tokenizer`` is the vocabulary's JSON file; by default it lies in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, data_dir, "documents"), definition), definition)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
