"""Decoding and parsing of JSON transaction payloads.

A message value is UTF-8 text holding one JSON object.  The fields Time,
V1..V28 and Amount are read as doubles by exact, case-sensitive name.  JSON
numbers (integers, and the bare tokens NaN, Infinity and -Infinity) keep their
value; an absent field, null, a string, an object or an array gives null
without touching the other fields.  Anything that is not UTF-8 text forming a
JSON object gives all nulls.  No row is ever dropped here.

Everything is a built-in Spark expression, so parsing stays inside
whole-stage code generation and runs once per row, except for the rare rows with
non-finite numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.spec import PAYLOAD_FIELDS, V_COLUMNS

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.DoubleType()) for name in PAYLOAD_FIELDS])

# Outcomes of one message, in the order they are tested.
NO_VALUE = "no_value"
UNPARSED = "unparsed"
AMOUNT_NAN = "amount_nan"
AMOUNT_MISSING = "amount_missing"
VALID = "valid"


def decode_payload(value: Column) -> Column:
    """Binary message value as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _is_non_finite(value: Column) -> Column:
    return F.isnan(value - value)


def _has_signed_infinity(text: Column) -> Column:
    """Whether ``+Infinity``, ``+INF`` or ``-INF`` stands outside strings; Spark's reader takes these for numbers."""
    bare = F.regexp_replace(F.regexp_replace(text, r"\\.", ""), '"[^"]*"', "")
    return (F.contains(text, F.lit("+I")) | F.contains(text, F.lit("-INF"))) & bare.rlike(r"\+I|-INF")


def parse_object(df, schema: T.StructType, value_col: str = "value"):
    """Append the fields of ``schema`` parsed from a JSON-object value; all null if it is not one complete object.

    The text is parsed as the first of two elements of an array. The second
    one holds the text's own hash, which no text can contain: it is found in
    its place only if the text is a single complete value. Spark's reader takes
    the strings "NaN" and "Infinity" for numbers, so rows with a non-finite
    number, and only these, are read once more as text: there a bare token
    keeps quotes and a string does not.

    The text and the parsed struct are projected once; the fields are then
    produced by ``inline(array(struct))``, a generator, which Catalyst does not
    inline into later filters and projections.
    """
    text, end = F.col("_text"), "complete text"
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

    def elements(fields: list[T.StructField]) -> Column:
        both = F.concat(F.lit("["), text, F.lit(f', {{"{end}": '), F.xxhash64(text).cast("string"), F.lit("}]"))
        return F.from_json(both, T.ArrayType(T.StructType([*fields, T.StructField(end, T.LongType())])), options)

    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    odd = F.lit(False)
    for name in doubles:
        odd = odd | _is_non_finite(F.col(f"_payload.`{name}`"))
    as_text = elements([T.StructField(name, T.StringType()) for name in doubles])
    whole = (F.size("_json") == 2) & (F.get("_json", F.lit(1))[end] == F.xxhash64(text)) & ~_has_signed_infinity(text)
    staged = (
        df.select("*", decode_payload(F.col(value_col)).alias("_text"))
        .select("*", elements(schema.fields).alias("_json"))
        .select("*", F.when(whole, F.get("_json", F.lit(0))).alias("_payload"))
        .select("*", F.when(odd, F.get(as_text, F.lit(0))).alias("_read"))
    )
    fields = []
    for f in schema.fields:
        value = F.col(f"_payload.`{f.name}`")
        if f.name in doubles:
            quoted = _is_non_finite(value) & ~F.startswith(F.col(f"_read.`{f.name}`"), F.lit('"'))
            value = F.when(~quoted, value)
        fields.append(value.alias(f.name))
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(*fields))))


def with_payload(df, value_col: str = "value"):
    """Append the 30 parsed payload fields to a message DataFrame."""
    return parse_object(df, PAYLOAD_SCHEMA, value_col)


def outcome(value: Column, amount: Column, fields: list[Column]) -> Column:
    """Why a message can or cannot be scored."""
    all_null = F.lit(True)
    for field in fields:
        all_null = all_null & field.isNull()
    return (
        F.when(value.isNull(), F.lit(NO_VALUE))
        .when(all_null, F.lit(UNPARSED))
        .when(F.isnan(amount), F.lit(AMOUNT_NAN))
        .when(amount.isNull(), F.lit(AMOUNT_MISSING))
        .otherwise(F.lit(VALID))
    )


def is_scorable(amount: Column) -> Column:
    """A message can be scored when its Amount is neither null nor NaN."""
    return amount.isNotNull() & ~F.isnan(amount)


def filled(column: Column) -> Column:
    """Null or NaN becomes 0.0; infinities and numbers stay."""
    return F.when(column.isNull() | F.isnan(column), F.lit(0.0)).otherwise(column)


def fill_features(df, columns=V_COLUMNS):
    """Replace missing V values with 0.0; Time and Amount are left as parsed."""
    return df.withColumns({name: filled(F.col(name)) for name in columns})


def terminal(key: Column) -> Column:
    """Message key as terminal id text (null key stays null)."""
    return key.cast("string")


def json_number(column: Column) -> Column:
    """A double as a JSON number token: null, NaN, Infinity, -Infinity, or its shortest exact text.

    Spark's ``to_json`` writes non-finite doubles as quoted strings, which
    readers take for text; producers and the parser here use the bare tokens.
    Casting a double to a string gives the shortest text that reads back to
    the same double.
    """
    inf = float("inf")
    return (
        F.when(column.isNull(), F.lit("null"))
        .when(F.isnan(column), F.lit("NaN"))
        .when(column == F.lit(inf), F.lit("Infinity"))
        .when(column == F.lit(-inf), F.lit("-Infinity"))
        .otherwise(column.cast("double").cast("string"))
    )


def json_integer(column: Column) -> Column:
    """An integer column as a JSON number token (null stays null)."""
    return F.coalesce(column.cast("long").cast("string"), F.lit("null"))


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """UTF-8 bytes of one JSON object from (name, already-encoded JSON token) pairs, in order."""
    parts = [F.concat(F.lit(f'"{name}": '), token) for name, token in fields]
    return F.encode(F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")), "UTF-8")


def json_text(column: Column) -> Column:
    """A string as a quoted JSON string (backslashes, quotes and control characters escaped)."""
    return F.to_json(F.array(column)).substr(F.lit(2), F.length(F.to_json(F.array(column))) - F.lit(2))


def encode_payload(extra: list[tuple[str, Column]] | None = None) -> Column:
    """The transaction payload of a row (Time, V1..V28, Amount, then ``extra``) as UTF-8 JSON bytes."""
    fields = [(name, json_number(F.col(name))) for name in PAYLOAD_FIELDS]
    return json_object(fields + list(extra or []))
