"""Hash-tree manifest of a dataset: one root digest vouches for every row, and each row has a short proof.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a tree of their own. Every 16
neighbouring nodes have one parent. A block of 256 neighbours keeps each of its levels as one string of
concatenated digests, so parents and siblings are substrings of fixed width. The digests of the blocks are
blocks in turn until a tree has a single node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import lookup, stored

BRANCH = 16
BLOCK = BRANCH * BRANCH  # leaves of one string: two levels of parents
DIGEST = 64  # characters of a hexadecimal SHA-256 digest


def digest(*parts: Column) -> Column:
    """SHA-256 of concatenated texts, as lowercase hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, so that no two rows spell the same text."""
    text = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def _placed(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, key, node, row) with each one's place in its tree (at) and the tree's size (n).

    Range partitions hold consecutive keys, so a node's place is its place in the partition plus the rows of
    its tree in earlier ones. No task sees a whole tree, however large.
    """
    nodes = stored(nodes.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    order = "tree", "key", "node", "tie"
    run = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "tree", "node", "row", F.monotonically_increasing_id().alias("number")), "leaves-in-order")
    part = F.shiftright("number", 33)  # the number's upper bits name the partition
    parts = run.groupBy("tree", part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    parts = stored(parts.selectExpr(
        "tree", "part", "sum(size) OVER (PARTITION BY tree ORDER BY part) - size - first AS shift",
        "sum(size) OVER (PARTITION BY tree) AS n"), "leaf-counts")
    return run.withColumn("part", part).join(lookup(parts), ["tree", "part"]).select(
        "tree", (F.col("number") + F.col("shift")).alias("at"), "n", "node", "row")


def _parents(level: Column) -> Column:
    width = BRANCH * DIGEST
    starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substr(level, at, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of neighbours (tree, block, n, members), their levels as strings, and the digest on top."""
    members = F.array_sort(F.collect_list(F.struct("at", "node", "row")))
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.max("n").alias("n"), members.alias("members"))
    n, lower, upper = F.col("n"), F.col("lower"), F.col("upper")
    return (blocks.withColumn("lower", F.array_join(F.transform("members", lambda m: m["node"]), ""))
            .withColumn("upper", F.when(n > 1, _parents(lower)))
            .withColumn("top", F.when(n > BRANCH, _parents(upper)).when(n > 1, upper).otherwise(lower)))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, from the leaves up to where every tree fits one block."""
    levels = []
    while True:
        levels.append(blocks := stored(_blocks(nodes), "hash-blocks"))
        if (blocks.agg(F.max("n")).first()[0] or 0) <= BLOCK:
            return levels
        nodes = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
                              F.col("top").alias("node"), F.lit(None).cast("string").alias("row"))


def _siblings(level: Column, place: Column) -> Column:
    """What stands before and after a node's digest among the children of its parent."""
    run = F.floor(place / BRANCH) * (BRANCH * DIGEST) + 1
    before = (place % BRANCH) * DIGEST
    return F.struct(F.substr(level, run.cast("int"), before.cast("int")).alias("left"),
                    F.substr(level, (run + before + DIGEST).cast("int"),
                             ((BRANCH - 1) * DIGEST - before).cast("int")).alias("right"))


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Each leaf (tree, node, row) with its path of siblings, continued by the path of its tree's root, and what
    else `roots` (tree, path, ...) says of the tree."""
    more = [c for c in roots.columns if c not in ("tree", "path")]
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        place = F.col("at") % BLOCK
        height = F.when(F.col("n") > BRANCH, 2).when(F.col("n") > 1, 1).otherwise(0)
        own = F.slice(F.array(_siblings(F.col("lower"), place),
                              _siblings(F.col("upper"), F.floor(place / BRANCH))), F.lit(1), height)
        leaves = (blocks.join(above, ["tree", "block"])
                  .select("tree", "n", "lower", "upper", "path", *more, F.inline("members"))
                  .select("tree", "at", "node", "row", F.concat(own, "path").alias("path"), *more))
        above = leaves.select("tree", F.col("at").alias("block"), "path", *more)
    return leaves


def manifest(rows: DataFrame, leaf: Column, *, group: Column, key: Column, row: Column) -> DataFrame:
    """row, leaf, subroot, root and path for each of `rows`.

    `leaf` is the row's digest, `group` a text that names its tree (null: a tree of its own, the first), and
    leaves stand in the order of `key`. `row` is what the caller wants back to know the row by. The path lists
    the siblings (left, right) of each node from the leaf to the root. Rows with equal keys stand in the order
    of their digests, and equal rows are leaves of their own. A table without rows has an empty manifest.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),  # "-" sorts before "="
                         key.alias("key"), leaf.alias("node"), row.alias("row"))
    levels = _grow(_placed(leaves))
    subroots = levels[-1].select("tree", F.col("top").alias("node"))
    above = _grow(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node",
                                          F.col("tree").alias("row"))))
    siblings = "array<struct<left:string,right:string>>"
    root = above[-1].select("tree", F.array().cast(siblings).alias("path"), F.col("top").alias("root"))
    groups = _descend(above, root).select(F.col("row").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    return _descend(levels, groups).select("row", F.col("node").alias("leaf"), "subroot", "root", "path")


def proof(path: Column) -> Column:
    """One digest over all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; it differs from the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))
