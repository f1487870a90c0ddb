"""Turn a table of documents into packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the data folder,
which also holds the labels that the filters learn from.  Each result is written as Parquet and read
again for the next stage, so a failed run can start again from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.llm import near_duplicates, packing, quality_rules, queries, toxicity
from folio.llm.word_units import read_texts
from folio.session import new_work_dir, table_path


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, table_path(data_dir, "labels"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rule list learned from the quality labels."""
    return quality_rules.keep_good(docs, quality_rules.fit(docs, _labels(spark, data_dir)))


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose restored text scores as harmless."""
    return toxicity.keep_civil(docs, toxicity.fit(docs, _labels(spark, data_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack_documents(docs, queries.tokenizer_ranks())


STAGES = [
    ("quality rules", reject_low_quality),
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = read_texts(spark, table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
