"""Build a training corpus from the documents table: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of ``docs``. ``run`` writes every stage's result as Parquet in the shared folder and reads it
back as the next stage's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import exact_dedup, mixing, packing, queries, repetition, simhash
from carepulse.llm.tokens import tokenizer_file
from carepulse.session import saved


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or mostly repeat themselves."""
    return docs.filter(repetition.passes(repetition.repetition(F.col("text"))))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_duplicates(docs, queries.new_index_name())


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of languages that are short of their target share."""
    return mixing.mix(docs, queries.LANGUAGE_SHARES)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_duplicates),
    ("near_dedup", near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
