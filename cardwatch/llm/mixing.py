"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Every document draws an exponential key whose rate is its quality weight. A
source's documents in order of their keys, cut where their sizes reach the
budget, are a sample in which better documents are likelier. Everything here is
a DataFrame expression; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and how often a document may be taken.
SHARE, MOST_EPOCHS = 1.5, 2
#: Ranges of keys that a source is cut into, so that no task orders a whole source. A power of two.
RANGES = 4096
#: Sources that are sent to every task at most; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Documents with a weight of their own that are sent to every task at most, about 16 bytes each.
BROADCAST_WEIGHTS = 500_000


def words_in(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def key_position(key: str, weight: Column, seed: int) -> Column:
    """The exponential key -ln(u) / weight, mapped in order onto 0..1 (1 - u^(1/weight)).

    ``u`` is a hash of the document's key, so reruns and retried tasks agree.
    """
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return 1 - F.pow(u, 1 / weight)


def source_group(source: str) -> Column:
    """``source`` as text that is never null, so that null sources join like others."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: int) -> DataFrame:
    """``group``, ``source_size`` and ``target`` from one row per source with its ``name`` and ``source_size``.

    Sources take ``weights`` in turn by name (code points, null last). Targets
    share out ``share`` of all words by weight, but none exceeds ``most_epochs``
    times its source; what is over goes to the others by weight. The common
    level (words per unit of weight) is what is left after the sources that
    fill up first, over the weight of the rest, at its highest.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "most", most_epochs * F.col("source_size")
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), "group")
    whole = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(whole) - full_before) / weight_left
    target = F.least(F.col("most").cast("double"), F.max("level").over(whole) * F.col("weight"))
    return weighed.withColumn("level", level).select("group", "source_size", target.alias("target"))


def source_plans(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``epochs``, the complete passes over the source, and ``cut``, the last document of the rest.

    ``placed`` has each document's ``group``, ``key``, ``size``, ``position``
    and ``range``. Sizes are summed per range of keys first; only the range in
    which the budget runs out is ordered document by document. The document at
    the edge is taken if that brings the sum nearer to the target.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("group").orderBy("range")
    ranges = placed.groupBy("group", "range").agg(F.sum("size").alias("in_range")).withColumn("upto", F.sum("in_range").over(earlier))
    edge = (
        ranges.join(targets.select("group", "rest"), "group")
        .withColumn("before", F.col("upto") - F.col("in_range"))
        .where("upto > rest and before <= rest")
        .select("group", "range", "rest", "before")
    )
    in_order = Window.partitionBy("group", "range").orderBy("position", "key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    nothing = F.struct((F.min("range") / RANGES).alias("position"), F.lit(None).cast(placed.schema["key"].dataType).alias("key"))
    cuts = (
        placed.join(edge, ["group", "range"])
        .withColumn("taken", middle <= F.col("rest"))
        .groupBy("group")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.struct("position", "key"))), nothing).alias("cut"))
    )
    return targets.join(cuts, "group", "left").select("group", "source_size", "target", "epochs", "cut")


def mix(
    documents: DataFrame,
    quality: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """``documents`` with ``size`` (words), ``source_size``, ``target`` (words for its source) and ``copies``.

    ``copies`` says how often the mix takes the document: once per complete
    epoch of its source, and once more if the last, partial epoch draws it. The
    partial epoch favours documents with a high ``weight`` in ``quality`` (one
    row per ``key``; 1 where there is none). Null texts have size 0, and null is
    a source like any other. Equal rows are taken alike. Columns of
    ``documents`` that have one of the new names are replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.drop("size", "source_size", "target", "copies")
    weighed = documents.withColumns({"size": words_in(text), "_group": source_group(source)})
    if quality is None:
        weighed = weighed.withColumn("_weight", F.lit(1.0))
    else:
        # Only weights other than 1 are sent, and texts are shuffled only if there are too many of these.
        own = quality.groupBy(key).agg(F.max("weight").alias("_own")).where("_own <> 1").checkpoint()
        weighed = weighed.join(F.broadcast(own) if own.count() <= BROADCAST_WEIGHTS else own, key, "left").withColumn("_weight", F.coalesce("_own", F.lit(1.0))).drop("_own")
    weighed = weighed.withColumn("_position", key_position(key, F.col("_weight"), seed))
    placed = weighed.select(
        F.col(key).alias("key"), F.col("_group").alias("group"), F.col(source).alias("name"), "size",
        F.col("_position").alias("position"), F.floor(F.col("_position") * RANGES).alias("range"),
    ).checkpoint()
    sizes = placed.groupBy("group").agg(F.first("name").alias("name"), F.sum("size").alias("source_size"))
    plans = source_plans(placed, source_targets(sizes, weights, share, most_epochs)).withColumnsRenamed({"group": "_group", "epochs": "_epochs", "cut": "_cut"}).checkpoint()
    if plans.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    drawn = F.coalesce(F.struct(F.col("_position").alias("position"), F.col(key).alias("key")) <= F.col("_cut"), F.lit(False))
    # Documents without words cost nothing, so a full source may seem to have room for them once more.
    copies = F.least(F.col("_epochs") + drawn.cast("int"), F.lit(most_epochs))
    return weighed.join(plans, "_group").select(
        *documents.columns, "size", "source_size", "target", copies.cast("int").alias("copies")
    )
