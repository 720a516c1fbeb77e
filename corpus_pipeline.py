"""From raw documents to token files: one stage after the other, each over all that the last one kept.

A stage is a function of (spark, docs, sf_dir). All but the last return the
columns of ``documents``, extra ones included; ``sf_dir`` is the folder of the
tables that some stages read beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, jobs, language, linking, mixing, simhash
from cardwatch.session import run_dir
from cardwatch.sources.tables import table_path

#: Bytes of text encoded at a time. Executors still hold memory from the stages before, so it is less than for token files alone.
ENCODED_BYTES = 2 << 20


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: texts that are null, hold no letter or fit two languages alike."""
    rows = docs.select(F.struct("*").alias("row"))
    found = language.identify(rows, language.fit(docs), "row.text")
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that say almost the same, keep the one with the smallest id. A row without an id stays."""
    groups = simhash.near_copies(docs)
    return linking.without(docs, groups.where("doc_id <> component_id"), "doc_id").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark. A row without an id stays."""
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return linking.without(docs, found.where(F.size("spans") > 0), "doc_id").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed = mixing.mix(rows, jobs.quality_weights(spark, sf_dir))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all texts as token-id files, and return where each document lies in them."""
    return jobs.token_index(spark, docs, encoded_bytes=ENCODED_BYTES)


STAGES = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written, and read again by the next."""
    docs = jobs.documents_of(spark, sf_dir)
    for _, stage in STAGES:
        folder = run_dir(spark, "corpus-stages")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
