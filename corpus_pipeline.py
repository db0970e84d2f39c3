"""From raw documents to token ids: toxic, poor, repeated and benchmark texts go, the others are encoded.

Each stage takes the documents that the one before kept, as a Parquet table in
the cluster's shared folder, and returns those that stay; the last one returns
their token ids.

Null texts count as empty. Repeated rows are judged alike, until the near duplicates
go. Stages keep all columns, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordrank.llm import bpe, decontamination, near_duplicates, quality, toxicity
from wordrank.llm.queries import GOOD_FROM, TOXIC_FROM, tokenizer_file, training_labels
from wordrank.llm.workers import stored
from wordrank.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are less likely toxic than not, as learnt from the table ``labels``.

    Empty texts score as those without any insult. Without labels, all documents stay.
    """
    model = toxicity.train_toxicity(docs, training_labels(spark, sf_dir))
    score = unused_name(docs)
    return toxicity.with_toxicity(docs, model, score).where(f"`{score}` < {TOXIC_FROM}").drop(score)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are good with a probability of ``GOOD_FROM`` at least, as learnt from the table ``labels``.

    Empty texts have a score too. Without labels, all documents stay.
    """
    model = quality.train_quality(docs, training_labels(spark, sf_dir))
    score = unused_name(docs)
    return quality.with_quality(docs, model, score).where(f"`{score}` >= {GOOD_FROM}").drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates; empty texts have none and stay."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the table ``benchmark``; those without five words hold none."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``[doc_id, ids]`` of the remaining documents; an empty text has no ids."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "score" + "_" * max(map(len, docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
