"""Mixes sources to target weights within a token budget.

Sources form a tree, such as domain, language, source.  The budget flows down by
weight.  A node can't take more than its documents hold times the epochs allowed;
what it can't take goes to its siblings by their weights, and only what all of
them can't take is left to the level above.  Each leaf then fills its share with
whole epochs and the beginning of one more, each epoch in its own seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.common import ROW_KEY, read, with_key
from panelrank.session import work_root

#: Documents whose running token count one task takes, on average.
SLICE_ROWS = 4096
#: Tasks that the documents of one leaf are spread over to learn its share.
LEAF_PARTS = 64


def word_count(text: Column) -> Column:
    """Words as the measure of tokens; null and empty texts have none."""
    blanks = F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.char_length(text) > 0, blanks + 1).otherwise(0).cast("long")


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """``leaves`` (levels, capacity) with the tokens ``granted`` to each.

    ``weights`` names the weight of a value by level; others weigh 1.  Among
    siblings a node gets weight times a common factor, or its capacity if less.
    The factor that spends the whole budget is the largest that any number of
    full siblings, those with the least room for their weight, leaves to the rest.
    """
    granted = None
    for depth, level in enumerate(levels):
        above, path = levels[:depth], levels[:depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        given = weights.get(level, {})
        weight = F.coalesce(*[F.when(F.col(level) == v, F.lit(float(w))) for v, w in given.items()], F.lit(1.0))
        nodes = nodes.withColumn("weight", weight)
        nodes = nodes.join(granted, above) if above else nodes.withColumn("granted", F.lit(float(budget)))
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), level)
        full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("factor", F.try_divide(F.col("granted") - full, left))
        granted = nodes.select(*path, F.least(F.col("capacity").cast("double"), F.greatest(F.lit(0.0), F.coalesce(
            F.max("factor").over(siblings), F.lit(0.0)) * F.col("weight"))).alias("granted"))
    return leaves.join(granted, levels)


def mix(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]] | None = None, share: float = 0.5,
        epochs: int = 2, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many ``copies`` of each document the mixture holds: doc_id, levels, tokens, copies (0 if none).

    The budget is ``share`` of all tokens.  A null level counts as an empty name.
    Every document that starts before the end of its leaf's share is taken whole, so
    a leaf can exceed its share by less than one document.  Empty documents come with every whole epoch
    and with the part of the last before its end.  Repeated rows count as
    documents of their own.
    """
    work_root(docs.sparkSession)
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    sizes = docs.select(docs[id_col].cast("long").alias("doc_id"), *names, word_count(docs[text_col]).alias("tokens")).checkpoint()
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("total"), F.count("*").alias("rows")).withColumn(
        "capacity", F.col("total") * epochs)
    total = leaves.agg(F.sum("total")).first()[0] or 0
    shares = share_budget(leaves, levels, weights or {}, total * share).select(
        *levels, F.coalesce(F.floor(F.try_divide(F.col("granted") + 1e-6, "total")), F.lit(0)).alias("whole"),
        (F.col("granted") + 1e-6).alias("granted"), "total", F.ceil(F.col("rows") / SLICE_ROWS).alias("slices"))
    # A leaf's order is cut into slices, so that its running count never needs one task for all its documents.
    place = F.xxhash64("doc_id", "whole", F.lit(seed)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    # Many documents can share a leaf; its shares are repeated so that they meet them in many tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(LEAF_PARTS)).cast("int")
    shares = shares.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LEAF_PARTS - 1))))
    placed = (sizes.withColumn("part", part).join(shares, [*levels, "part"])
              .withColumn("place", place).withColumn("slice", F.floor(F.col("place") * F.col("slices"))))
    before = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("tokens"))
               .select(*levels, "slice", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy(*levels, "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("offset") + F.sum("tokens").over(within)
    # ``granted`` is rounded up a little; a share that ends with a whole epoch has no room for more.
    room = F.col("granted") - F.col("whole") * F.col("total") - 2e-6
    fits = (reached - F.col("tokens") < room) | (F.col("total") == 0)
    return placed.join(offsets, [*levels, "slice"]).select(
        "doc_id", *levels, "tokens", (F.col("whole") + F.when(fits & (F.col("whole") < epochs), 1).otherwise(0)).cast("int").alias("copies"))


def with_kind(docs: DataFrame) -> DataFrame:
    """Adds ``domain``, the kind of document its length suggests, as the tree's first level."""
    size = F.coalesce(F.char_length("text"), F.lit(0))
    return docs.withColumn("domain", F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("book"))


def trim_sources(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``share`` of all words, spread evenly over languages and their sources, each document once at most.

    Sources that hold less than an even part stay whole; the largest give way.
    """
    keyed = with_key(docs)
    chosen = mix(keyed, ["lang", "source"], share=share, epochs=1, id_col=ROW_KEY).where("copies > 0").select(F.col("doc_id").alias(ROW_KEY))
    return keyed.join(chosen.distinct(), ROW_KEY, "left_semi").select(docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all tokens, spread evenly over kinds of documents, their languages and the sources of each."""
    return mix(with_kind(read(spark, data_dir, "documents")), ["domain", "lang", "source"])
