"""The corpus operators applied to the tables of one folder, each with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, extraction, language, licenses, linking, mixing, quality, repeats, simhash, tokenfile, vectors, whitening
from cardwatch.session import run_dir
from cardwatch.sources.tables import table_path


def documents_of(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents say almost the same: SimHash fingerprints and their groups."""
    return simhash.near_copies(documents_of(spark, tables))


def trained_language_classifier(spark: SparkSession, tables: str) -> language.Classifier:
    return language.fit(documents_of(spark, tables).where(~language.held_out()))


def identified_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    found = language.identify(documents_of(spark, tables).select("doc_id", "text", language.held_out().alias("held_out")), trained_language_classifier(spark, tables))
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Documents judged good are drawn twice as readily as unjudged ones, and those judged bad half as readily."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weight."""
    mixed = mixing.mix(documents_of(spark, tables), quality_weights(spark, tables))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenized_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and read back where each lies in them.

    ``tokenizer`` is the path of a tokenizers JSON file; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return token_index(spark, documents_of(spark, tables), tokenizer)


def token_index(
    spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, encoded_bytes: int = tokenfile.ENCODED_BYTES
) -> DataFrame:
    rules = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    folder = run_dir(spark, "token-files")
    tokenfile.write_tokens(documents, folder, rules, encoded_bytes=encoded_bytes)
    return tokenfile.read_tokens(spark, folder)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how many of their words these cover."""
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    found = decontamination.find_passages(documents_of(spark, tables), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes or more that occur twice are cut."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return repeats.cut_repeats(documents_of(spark, tables)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings of one label point almost the same way."""
    return vectors.near_vectors(spark.read.parquet(table_path(tables, "embeddings")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without its site's template."""
    return extraction.main_text(spark.read.parquet(table_path(tables, "pages"))).withColumn("n_chars", F.length("text").cast("long"))


def judged_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents read like those that people judged good and harmless."""
    documents = documents_of(spark, tables)
    good = spark.read.parquet(table_path(tables, "labels")).where("quality = 1 and toxic = 0")
    return quality.judge(documents, linking.only(documents, good, "doc_id"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings' first 16 principal components, scaled to equal variance."""
    return whitening.whiten(spark.read.parquet(table_path(tables, "embeddings")))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents name or quote a licence, and where."""
    mentioned = F.filter("matches", lambda match: match["mention"])
    starts = F.transform(mentioned, lambda match: match["start"])
    names = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")
    return licenses.find_licenses(documents_of(spark, tables)).select(
        "doc_id", "n_words", F.size(mentioned).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(mentioned).alias("base_labels"), names(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda match: match["share"])), F.lit(0.0)).alias("score"),
    )
