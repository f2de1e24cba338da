"""The tree of shared beginnings of conversations, and what caching them would save.

Conversations are cut into blocks of a fixed number of turns.  A block is known by a
digest of everything up to its end, so conversations are grouped by whole blocks first.  Where all
that reach a point go on with the same block, its turns have the same members as the
block.  Only where siblings diverge, their blocks, no longer their conversations, are split into turns to find where they part.

What a node's subtree holds is summed along conversations instead of down the tree: each
node counts for the one conversation that stands for it, which passes running sums to
all nodes on its own way.  So no step depends on how deep or how wide the tree is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.session import work_root

BLOCK_TURNS = 4
#: A node with more than this share of all nodes as children is sent to them as a small table; there can't be more than 1 / share.
WIDE = 0.001


def _turn_paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """conv_id, depth, node, chars of every turn, and of a start without text at depth 0.

    A node's name joins two 64-bit digests of all turns up to it.  Each digest combines
    those of single turns with their places, so it is a running aggregate.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn"), F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b")).alias("said"),
        F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    ids = rows.select("conv_id") if members is None else rows.select("conv_id").union(members.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    starts = ids.distinct().select("conv_id", F.lit(0).alias("depth"), F.lit(None).cast(rows.schema["said"].dataType).alias("said"),
                                   F.lit(0).cast("long").alias("chars"))
    numbered = rows.withColumn("depth", F.row_number().over(order)).select("conv_id", "depth", "said", "chars").union(starts)
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    digest = lambda part, seed: F.bit_xor(F.xxhash64("depth", f"said.{part}", F.lit(seed))).over(so_far)
    return numbered.select("conv_id", "depth", F.struct(digest("a", 2).alias("a"), digest("b", 3).alias("b")).alias("node"), "chars")


def _nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """node, parent, depth, chars, conv_id (the smallest member) and n_convs, by whole blocks first."""
    # Block 0 holds the start alone.  Its turns carry the digests of all that comes before them.
    block = F.ceil(F.col("depth") / block_turns)
    turn = F.struct("depth", "node", "chars")
    blocks = paths.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    before = F.lag(F.element_at("turns", -1)["node"]).over(Window.partitionBy("conv_id").orderBy("block"))
    blocks = blocks.select("conv_id", "turns", before.alias("from"), F.element_at("turns", -1)["node"].alias("to"))
    distinct = (blocks.groupBy("to").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("from").alias("from"),
                                         F.first("turns").alias("turns")).checkpoint())
    alone = distinct.groupBy("from").agg(F.count("*").alias("siblings"), F.min("to").alias("to")).where("siblings = 1").select("to")
    after = F.transform("turns", lambda t, i: F.struct(
        t["node"].alias("node"), F.when(i == 0, F.col("from")).otherwise(F.get("turns", i - 1)["node"]).alias("parent"),
        t["depth"].alias("depth"), t["chars"].alias("chars")))
    turns = lambda some: some.select("conv_id", "n_convs", F.inline(after))
    columns = ["node", "parent", "depth", "chars", "conv_id", "n_convs"]
    parted = (turns(distinct.join(alone, "to", "left_anti")).groupBy("node")
              .agg(*[F.first(c).alias(c) for c in columns[1:4]], F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    return turns(distinct.join(alone, "to", "left_semi")).select(columns).union(parted.select(columns))


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``.  The few parents that very many nodes share are sent to all tasks."""
    many = nodes.count()
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.broadcast(parents.where(F.col("n_children") > WIDE * many).drop("n_children"))
    usual = parents.where(F.col("n_children") <= WIDE * many).drop("n_children")
    root = nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = nodes.where("parent is not null")
    found = below.join(wide, "parent").unionByName(below.join(wide, "parent", "left_anti").join(usual, "parent"))
    return found.unionByName(root)


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends (conv_id, node).

    ``turns`` (conv_id, turn, role, text) is ordered by turn, null first, then by what was said; null roles and
    texts count as empty, and rows without a conv_id take no part.  Conversations of ``members``
    (conv_id) count even without turns.  Other columns are ignored, and repeated rows are turns of their own.

    A node stands for all conversations that begin with the same turns, the root for all.  Columns: node, parent
    (both named by digests), depth, conv_id (the smallest member), parent_conv_id (of the parent), n_convs, n_children,
    n_leaves (of its subtree, itself included) and saved_tokens: characters of last turns in its subtree that
    members other than the first needn't process again.
    """
    work_root(turns.sparkSession)
    paths = _turn_paths(turns, members).checkpoint()
    nodes = _nodes(paths, block_turns).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()

    own = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    # Only conversations that stand for some node have anything to pass on.
    ways = paths.join(own.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = (ways.select("node", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("leaf", "saved")])
            .groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    whole = _with_parent(nodes).join(sums, "node").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return whole, ends
