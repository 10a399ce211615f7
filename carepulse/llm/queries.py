"""The text operators on the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import (
    exact_dedup, language, mixing, packing, quality_model, repetition, secret_scan, simhash, token_files,
    toxicity, vector_search,
)
from carepulse.llm.tokens import tokenizer_file
from carepulse.llm.training import labelled_sample
from carepulse.session import new_run_dir
from carepulse.sources.tables import table_path

#: Wanted share of each language in the tokens of a corpus.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def new_index_name() -> str:
    """Name of a digest index that no earlier run has used."""
    return f"digest_index_{uuid.uuid4().hex[:12]}"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    sequences = packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return sequences.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of each document and whether it passes the rules on them."""
    measured = documents(spark, data_dir).select("doc_id", repetition.repetition(F.col("text")).alias("m"))
    m = F.col("m")
    return measured.select("doc_id", "m.*", repetition.base_failed(m).alias("base_failed"),
                           repetition.passes(m).alias("kept"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    decided = exact_dedup.deduplicate(documents(spark, data_dir), new_index_name())
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language probabilities, rate and copies of each document in a mixture by language."""
    return mixing.document_rates(documents(spark, data_dir), LANGUAGE_SHARES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in each document, with counts and a digest of those of the base kinds."""
    rules = secret_scan.BASE_RULES + secret_scan.MORE_RULES
    found = secret_scan.find_secrets(documents(spark, data_dir), rules)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rule"] < len(secret_scan.BASE_RULES))
    counts = [number(rule.kind) for rule in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def held_out(parts: int, part: int) -> Column:
    """Documents that no model learns from: CRC-32 of the id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts == part


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, from a model that learns from four fifths of them."""
    docs = documents(spark, data_dir)
    model = language.fit_on_table(docs.filter(~held_out(5, 0)))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"),
                       language.predict(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, from a model that learns from two thirds of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text", "n_chars")
    model = quality_model.fit_on_sample(
        labelled_sample(docs, labels(spark, data_dir).filter(~held_out(3, 1)), "quality", 4000))
    return _scores(docs, 3, 1, quality_model.quality(F.col("text"), F.col("n_chars"), model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, from a lexicon learnt from four fifths of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    sample = labelled_sample(docs, labels(spark, data_dir).filter(~held_out(5, 0)), "toxic", 6000)
    lexicon = toxicity.learn(sample["text"].tolist(), sample["label"].to_numpy(int))
    return _scores(docs, 5, 0, toxicity.toxicity(F.col("text"), lexicon))


def _scores(docs: DataFrame, parts: int, part: int, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out(parts, part).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files in id order and list what the files hold."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector, in steps of 1/256."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = rows.filter(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return vector_search.top_matches(vectors, vectors.filter("id % 50 = 0"))
