"""The labelled extract as a headered CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.cleaning import MissingColumnsError, missing_columns
from cardwatch.spec import LABEL, PAYLOAD_FIELDS

# How non-finite doubles and nulls appear in the file.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "true",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nullValue": "",
}


def header_and_types(spark: SparkSession, path: str) -> T.StructType:
    """The columns of a headered CSV, as its header writes them, with the types that its data show.

    Names may differ in case only. The user's session may not tell such names
    apart, so they are read in a session of their own.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact.read.options(**CSV_OPTIONS).csv(path).schema


def read_labelled_csv(spark: SparkSession, path: str, id_column: str | None = "row_id") -> DataFrame:
    """Read a headered CSV of labelled transactions, binding columns by header name.

    Names are matched with their case, so a further column ``v1`` beside ``V1``
    does no harm.  Types are inferred from the data and then fixed to the
    training types (doubles for Time, V1..V28, Amount; int for Class).  A
    missing path fails the read; a header lacking a required column fails with
    every missing name listed.  Where ``path`` is a folder, all its files have
    the same header.  Inference needs one extra pass over the data.
    """
    header = header_and_types(spark, path)
    missing = missing_columns(header.names)
    if missing:
        raise MissingColumnsError(missing)
    by_place = T.StructType([T.StructField(f"_{i}", f.dataType) for i, f in enumerate(header.fields)])
    raw = spark.read.options(**CSV_OPTIONS).schema(by_place).csv(path)
    kinds = {name: "double" for name in PAYLOAD_FIELDS} | {LABEL: "int"}
    if id_column in header.names:
        kinds = {id_column: "long"} | kinds
    return raw.select(*[F.col(f"_{header.names.index(name)}").cast(kind).alias(name) for name, kind in kinds.items()])


def write_labelled_csv(df: DataFrame, path: str) -> None:
    """Write labelled rows as headered CSV that ``read_labelled_csv`` reads back exactly.

    Spark writes doubles with their shortest exact text and non-finite values
    as NaN / Infinity / -Infinity; nulls become empty fields.
    """
    df.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "inferSchema"}).csv(path)
