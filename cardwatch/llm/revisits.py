"""Web-archive revisits: "not modified" answers completed from the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may renew; all others stay as the full response had them.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Seconds of capture time that one task orders per address.
STRETCH_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The address without what does not change the resource.

    Scheme, "www.", default port, fragment and a final slash go, the host is in
    lower case, and query parameters are in order.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = lambda group: F.regexp_extract(bare, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?]*)([^?]*)\??(.*)$", group)
    host = F.regexp_replace(F.regexp_replace(F.lower(parts(1)), r"^www\d*\.", ""), r":(80|443)?$", "")
    query = F.array_join(F.array_sort(F.split(parts(3), "&")), "&")
    return F.concat(host, F.regexp_replace(parts(2), r"/+$", ""), F.when(parts(3) != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: str, name: str) -> Column:
    return F.col(headers)[name]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``canonical``, ``outcome``, ``source_id`` and the completed ``headers``, ``digest`` and ``length``.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map), and the payload's ``digest`` and ``length``. A record
    with status 304 refers to the latest earlier record of the same canonical
    address with status 200. Outcomes:

    * ``response``: not a 304 record; returned as it is;
    * ``resolved``: the validators agree (the entity tags, weak or strong, if both
      have one, else the modification dates); the payload's ``digest`` and ``length`` are those of the
      response, ``source_id`` names it, and its headers are kept except that the
      revisit's own renew those in ``RENEWED``;
    * ``changed``: the validators differ, or there are none to compare;
    * ``missing``: there is no earlier response, or address or time is null.

    Header names are compared in lower case and returned so; of names that differ
    in case only, the first by code point counts. Of responses
    captured at one time the one with the largest ``record_id`` counts. Each
    address is ordered by the hour; the last response of earlier hours comes
    from a summary, so an address with very many captures needs no task of its own.
    """
    entries = F.array_sort(F.map_entries("headers"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    lowered = F.map_from_arrays(names, F.transform(names, lambda name: F.filter(entries, lambda e: F.lower(e["key"]) == name)[0]["value"]))
    full = F.struct("time", "record_id", F.to_json("headers").alias("headers"), "digest", "length")
    rows = (
        records.withColumn("headers", F.coalesce(lowered, F.create_map().cast("map<string,string>")))
        .withColumns({"canonical": canonical_url(F.col("url")), "time": F.unix_micros(F.col("captured_at").cast("timestamp"))})
        .withColumn("stretch", F.floor(F.col("time") / (STRETCH_SECONDS * 1_000_000)))
        .withColumn("full", F.when((F.col("status") == 200) & F.col("time").isNotNull() & F.col("canonical").isNotNull(), full))
    )
    latest = rows.where("full is not null").groupBy("canonical", "stretch").agg(F.max("full").alias("latest"))
    stretches = rows.where("canonical is not null and stretch is not null").select("canonical", "stretch").distinct().join(latest, ["canonical", "stretch"], "left")
    before = Window.partitionBy("canonical").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select("canonical", "stretch", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("canonical", "stretch").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("own", F.max("full").over(within)).join(carried, ["canonical", "stretch"], "left").withColumn("base", F.coalesce("own", "carried"))

    base = F.from_json("base.headers", "map<string,string>")
    strip = lambda tag: F.regexp_replace(tag, "^W/", "")
    tags = strip(_header("headers", "etag")), strip(base["etag"])
    agree = F.coalesce(tags[0] == tags[1], _header("headers", "last-modified") == base["last-modified"], F.lit(False))
    revisit = F.coalesce(F.col("status") == 304, F.lit(False))
    outcome = F.when(~revisit, "response").when(F.col("base").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    renewing = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(base, lambda name, _: ~F.array_contains(F.map_keys(renewing), name)), renewing)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "status", "canonical", "outcome",
        F.when(resolved, F.col("base.record_id")).alias("source_id"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("base.digest")).otherwise(F.col("digest")).alias("digest"),
        F.when(resolved, F.col("base.length")).otherwise(F.col("length")).alias("length"),
    )
