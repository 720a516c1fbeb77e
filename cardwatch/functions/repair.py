"""Repairs of message values that hold a whole transaction in a form the parser does not read.

Three faults of producers can be undone without guessing, alone or together:

* the text is UTF-16 with a byte-order mark, not UTF-8;
* the object is the only element of an array;
* ``Amount`` is a string that holds exactly one JSON number.

Anything else stays as it is: truncated text, or other fields given as strings.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.payload import PAYLOAD_SCHEMA, decode_payload, parse_object

#: Byte-order marks and the encoding of what follows them.
BYTE_ORDERS = ((codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be"))
ONE_ELEMENT = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def marked_text(value: bytes | None) -> str | None:
    """The text after a UTF-16 byte-order mark; None without a mark, or if the rest is not UTF-16."""
    for mark, encoding in BYTE_ORDERS:
        if value is not None and value.startswith(mark):
            try:
                return value[len(mark) :].decode(encoding)
            except UnicodeDecodeError:
                return None
    return None


def parse_repaired(messages: DataFrame, value: str = "value") -> DataFrame:
    """``messages`` with the payload fields parsed after repair, all null where nothing could be parsed."""

    def decode(values: pd.Series) -> pd.Series:
        return values.map(marked_text).astype(object)

    text = F.coalesce(F.pandas_udf(decode, "string")(value), decode_payload(F.col(value)))
    inside = F.regexp_extract("_whole", ONE_ELEMENT, 1)
    # What was inside an array counts only if it is one complete object, which the parser checks.
    texts = messages.withColumn("_whole", text).withColumn("_object", F.when(F.col("_whole").rlike(ONE_ELEMENT), inside).otherwise(F.col("_whole")))
    quoted = parse_object(texts, T.StructType([T.StructField("Amount", T.StringType())]), "_object").withColumnRenamed("Amount", "_amount")
    number = F.when(F.col("_amount").rlike(JSON_NUMBER), F.col("_amount").try_cast("double"))
    parsed = parse_object(quoted, PAYLOAD_SCHEMA, "_object").withColumn("Amount", F.coalesce("Amount", number))
    return parsed.drop("_whole", "_object", "_amount")
