"""From raw documents to training sequences: the stages of the corpus pipeline, in order.

Each stage takes the documents that the stage before it kept. All but the last return the
columns of ``documents``; the last returns piece ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from welldeck.llm.lines import remove_repeated_lines
from welldeck.llm.mixing import mix_sources
from welldeck.llm.near_duplicates import keep_one_per_group
from welldeck.llm.pieces import default_model, encode_documents
from welldeck.llm.toxicity import fit_toxicity, toxicity_score
from welldeck.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones."""
    score = toxicity_score(fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    return docs.where(score("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their share."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each stage's result kept as Parquet.

    The results stay in a new folder under the shared checkpoint folder.
    """
    root = f"{shared_dir(spark)}/welldeck/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
