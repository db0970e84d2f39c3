"""Queries that apply the operators of this subpackage to whole tables, each ``(spark, tables_dir) -> DataFrame``.

The tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordrank.llm import (
    bpe,
    decontamination,
    filter_audit,
    lattice_model,
    line_labels,
    near_duplicates,
    quality,
    shards,
    similar_sets,
    token_alignment,
    token_files,
    toxicity,
)
from wordrank.llm.labelled import fold
from wordrank.tables import load, new_work_dir

# Documents score as good from this probability on, and as toxic from the other.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "documents").select("doc_id", "text")


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels of four fifths of the documents; the rest stays unseen for measuring."""
    return load(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and read them back: ``[doc_id, start, n_tokens, ids_crc32]``."""
    path = new_work_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, learnt from labelled documents: ``[doc_id, held_out, score, predicted]``."""
    docs = _documents(spark, tables_dir)
    model = quality.train_quality(docs, training_labels(spark, tables_dir))
    return _predicted(quality.with_quality(docs, model, "score"), GOOD_FROM)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from labelled documents: ``[doc_id, held_out, score, predicted]``."""
    docs = _documents(spark, tables_dir)
    model = toxicity.train_toxicity(docs, training_labels(spark, tables_dir))
    return _predicted(toxicity.with_toxicity(docs, model, "score"), TOXIC_FROM)


def _predicted(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = fold(F.col("doc_id"), 5) == 0
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards by their id, with each one's place in its shard."""
    return shards.shard_documents(_documents(spark, tables_dir))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that it holds."""
    return decontamination.find_items(_documents(spark, tables_dir), load(spark, tables_dir, "benchmark"))


def score_text_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents, learnt from nine tenths of them; the rest is held out."""
    docs = _documents(spark, tables_dir).withColumn("training", fold(F.col("doc_id"), 10) != 0)
    scored = lattice_model.score_texts(docs, tokenizer_file("piece_bpe_32k.model"), "training")
    return scored.withColumn("held_out", ~F.col("trained")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and content share of every document, and whether it is kept."""
    docs = _documents(spark, tables_dir)
    return line_labels.apply_rules(docs, line_labels.train_lines(docs, training_labels(spark, tables_dir)))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: ``[doc_id, text_hash, class_id]``."""
    return near_duplicates.near_duplicate_classes(_documents(spark, tables_dir))


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of documents linked by nearly equal shingle sets: ``[doc_id, n_shingles, component_id]``."""
    return similar_sets.similar_components(_documents(spark, tables_dir))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(_documents(spark, tables_dir), *files)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of them."""
    return filter_audit.audit_filters(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
