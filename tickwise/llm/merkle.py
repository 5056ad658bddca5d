"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of one tree for each group; the roots of these trees are the
leaves of a last one. A node is the SHA-256 of its two children's digests, as
hex text; the last node of a level may have a single child. A row's proof is the
list of siblings on its way to the root, from which anyone who has the row can
work out the root again.

Proofs are found by pointer jumping. Every node first holds the sibling next to
it, a segment of one level. Each round joins nodes with the ancestor at which
their segment ends and appends its segment, which doubles all of them, until
the segments of the leaves reach the root. A round needs only nodes whose level
is a multiple of the segments' length, so the table shrinks to the leaves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.sources.sinks import new_run_folder

# Levels that are built at once, from 4,096 nodes side by side. Ancestors above
# them are joined once for each such block of leaves, so no key of a join has more rows.
BLOCK_LEVELS = 12
_NODES = "tree string, leaves long, height int, level int, pos long, digest string, siblings binary"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each value with its length in bytes, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their position in their tree, its number of leaves and its height."""
    order = ["tree", "key", "leaf"]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "number", F.monotonically_increasing_id()).write.parquet(folder)
    # A row's number has its range above the low 33 bits; rows of a tree are neighbours within a range.
    rows = leaves.sparkSession.read.parquet(folder).withColumn("range", F.shiftright("number", 33))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shares = rows.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    height = F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0)
    return rows.join(shares, ["tree", "range"]).withColumns(
        {"pos": F.col("number") + F.col("shift"), "height": height}).drop("number", "range", "shift")


def _grow(nodes: pa.Table, levels: int) -> pa.Table:
    """The next levels above neighbouring nodes of one tree: each node's sibling, and the digest at the top."""
    nodes = nodes.sort_by("pos")
    tree, leaves, height, level, pos = (nodes.column(c)[0].as_py() for c in ("tree", "leaves", "height", "level", "pos"))
    digests = [d.encode() for d in nodes.column("digest").to_pylist()]
    top = min(height, level + levels)
    out = []
    while level < top:
        for i in range(len(digests)):
            sibling = digests[i ^ 1] if i ^ 1 < len(digests) else b""
            out.append((level, pos + i, None, bytes.fromhex(sibling.decode())))
        digests = [hashlib.sha256(b"".join(digests[i : i + 2])).hexdigest().encode() for i in range(0, len(digests), 2)]
        level, pos = level + 1, pos >> 1
    # A tree of one leaf has no siblings at all.
    out.append((level, pos, digests[0].decode(), None if height else b""))
    columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.string(), pa.binary()))]
    same = [pa.array([v] * len(out), t) for v, t in ((tree, pa.string()), (leaves, pa.int64()), (height, pa.int32()))]
    return pa.Table.from_arrays([*same, *columns], names=["tree", "leaves", "height", "level", "pos", "digest", "siblings"])


def _nodes(placed: DataFrame, height: int, folder: str, levels: int) -> DataFrame:
    """All nodes of all trees, each with its sibling; roots have a digest."""
    spark = placed.sparkSession
    lowest = placed.select("tree", "leaves", "height", F.lit(0).alias("level"), "pos", F.col("leaf").alias("digest"))
    bases = range(0, max(height, 1), levels)
    for base in bases:
        block = F.shiftright("pos", levels).alias("block")
        lowest.groupBy("tree", block).applyInArrow(lambda nodes: _grow(nodes, levels), _NODES).write.parquet(f"{folder}/base={base}")
        lowest = spark.read.schema(_NODES).parquet(f"{folder}/base={base}").where(
            (F.col("level") == base + levels) & (F.col("height") > F.col("level"))).drop("siblings")
    return spark.read.schema(_NODES).parquet(*[f"{folder}/base={b}" for b in bases])


def _jumped(nodes: DataFrame, height: int, folder: str, levels: int) -> DataFrame:
    """For every leaf, its siblings up to the root of its tree."""
    paths, span = nodes.where("siblings IS NOT NULL").select("tree", "leaves", "level", "pos", "siblings"), 1
    while span < height:
        at, reach = F.col("level"), F.lit(span)
        first = F.expr("shiftleft(pos, level)")
        lower = paths.where(at % (2 * span) == 0).withColumns({
            "end": at + reach, "over": F.shiftright("pos", span), "block": F.shiftright(first, levels)})
        last = F.least(F.expr("shiftleft(pos + 1, level)"), F.col("leaves")) - 1
        upper = paths.where(at % (2 * span) == span).select(
            "tree", at.alias("end"), F.col("pos").alias("over"), F.col("siblings").alias("further"),
            F.explode(F.sequence(F.shiftright(first, levels), F.shiftright(last, levels))).alias("block"))
        # Segments that end at a root have no ancestor to go on from.
        lower.join(upper, ["tree", "end", "over", "block"], "left").select(
            "tree", "leaves", "level", "pos", F.concat("siblings", F.coalesce("further", F.lit(b""))).alias("siblings")
        ).write.parquet(f"{folder}/{span}")
        paths, span = nodes.sparkSession.read.parquet(f"{folder}/{span}"), 2 * span
    return paths.where("level = 0").select("tree", "pos", "siblings")


def prove(leaves: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Merkle trees over ``leaves``, which are ordered by ``key`` within each ``tree``.

    ``leaf`` is a digest in hex; further columns are kept. Adds the leaf's
    position ``pos``, the number of ``leaves`` of its tree, its ``height``, the
    ``root`` and the ``siblings`` from the leaf up, 32 bytes each. Equal keys are
    ordered by leaf; null keys come first. Tables are written to the new ``folder``.
    """
    placed = _placed(leaves, f"{folder}/leaves")
    height = placed.agg(F.max("height")).first()[0] or 0
    nodes = _nodes(placed, height, f"{folder}/nodes", levels)
    roots = nodes.where("level = height AND digest IS NOT NULL").select("tree", "leaves", F.col("digest").alias("root"))
    found = placed.join(_jumped(nodes, height, f"{folder}/paths", levels), ["tree", "pos"])
    return _join_trees(found, roots, levels)


def _join_trees(rows: DataFrame, trees: DataFrame, levels: int) -> DataFrame:
    """``rows`` with the columns of their tree, which also has its number of ``leaves``.

    A tree can hold most rows, so they are joined block by block.
    """
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("leaves") - 1, levels))).alias("block")
    return rows.withColumn("block", F.shiftright("pos", levels)).join(
        trees.select("*", blocks).drop("leaves"), ["tree", "block"]).drop("block")


def fold(leaf: Column, pos: Column, leaves: Column, height: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    def step(so_far: Column, level: Column) -> Column:
        node, used = so_far["node"], so_far["used"]
        own = F.call_function("shiftright", pos, level)
        alone = own == F.call_function("shiftright", leaves - 1, level)
        left = own % 2 == 0
        other = F.lower(F.hex(F.substring(siblings, used * 32 + 1, F.lit(32))))
        joined = F.when(left & alone, node).when(left, F.concat(node, other)).otherwise(F.concat(other, node))
        return F.struct(F.sha2(joined, 256).alias("node"), (used + F.when(left & alone, 0).otherwise(1)).alias("used"))

    levels = F.when(height > 0, F.sequence(F.lit(0), height - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, F.struct(leaf.alias("node"), F.lit(0).alias("used")), step)["node"]


def manifest(leaves: DataFrame, group: str, key: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs of all ``leaves`` (columns ``leaf``, ``group``, ``key`` and any others) up to one root.

    Groups are ordered by their text, byte by byte, with null first. Every row,
    repeated ones included, is a leaf. Adds ``subroot`` (root of the group),
    ``root``, ``siblings`` (all up to the root) and ``path``, which
    :func:`proven_root` needs. ``levels`` of a tree are built at once. Columns of ``leaves`` with these names are left out. An empty table has no root and gives no rows.
    """
    folder = new_run_folder(leaves.sparkSession, "merkle")
    others = [c for c in leaves.columns if c not in ("leaf", "subroot", "root", "siblings", "path")]
    named = leaves.select("leaf", F.struct(*others).alias("row"), F.col(key).alias("key"),
                          F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")).alias("tree"))
    # Sorting looks at its input twice, so the digests are stored first.
    named.write.parquet(f"{folder}/digests")
    rows = prove(leaves.sparkSession.read.parquet(f"{folder}/digests"), f"{folder}/groups", levels)
    groups = rows.where("pos = 0").select(F.lit("all").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.col("leaves").alias("size"))
    above = prove(groups, f"{folder}/top", levels).select(
        F.col("key").alias("tree"), F.col("size"), F.col("root").alias("whole"), F.col("siblings").alias("further"),
        F.struct("pos", "leaves", "height").alias("above"))
    return _join_trees(rows, above.withColumnRenamed("size", "leaves"), levels).select(
        "row.*", "leaf", F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("siblings", "further").alias("siblings"),
        F.struct(F.struct("pos", "leaves", "height").alias("group"), F.col("above"),
                 F.octet_length("siblings").alias("size")).alias("path"))


def proven_root(leaf: Column, siblings: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by a proof from :func:`manifest`; equal to ``root`` if the row is unchanged."""
    lower, upper = path["group"], path["above"]
    subroot = fold(leaf, lower["pos"], lower["leaves"], lower["height"], siblings)
    return fold(subroot, upper["pos"], upper["leaves"], upper["height"], F.substring(siblings, path["size"] + 1, F.octet_length(siblings)))
