"""Merkle manifest of a dataset, with a proof for every row.

Every row is a leaf.  The leaves of a part, in order of id, form a binary hash
tree, and the roots of the parts form another one, whose root stands for the
whole dataset.  A row's proof holds the hashes beside its path to that root:
whoever has the root can check a single row without reading any other.

Trees are built in strides of eight levels, so a group never holds more than 256
nodes.  Each node then knows the siblings on the way to its ancestor one
stride up.  Joining nodes with those ancestors doubles the distance and
concatenates the two lists, until the leaves reach the root: a tree of 2^32
leaves takes three joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.frames import table
from mailyard.session import stage

STRIDE = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself, null as ``-``."""

    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        proof,
        F.col(leaf) if isinstance(leaf, str) else leaf,
        lambda node, sibling: F.sha2(
            F.when(sibling["left"], F.concat(sibling["digest"], node)).otherwise(
                F.concat(node, sibling["digest"])
            ),
            256,
        ),
    )


def number_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, from 0, and ``size`` to the rows of each ``part``, in ascending order, null first.

    Rows are sorted in ranges; a row's position is the number of rows its part
    has in earlier ranges plus its place in its own.  No part is sorted in one task.
    """
    slots = stage(
        rows.repartitionByRange("part", *order)
        .sortWithinPartitions("part", *order)
        .withColumn("slot", F.monotonically_increasing_id()),
        "manifest-order",
    ).withColumn("range", F.shiftright("slot", 33))
    by_part = Window.partitionBy("of")
    earlier = by_part.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        slots.groupBy(F.col("part").alias("of"), F.col("range").alias("in"))
        .agg(F.min("slot").alias("first"), F.count("*").alias("n"))
        .withColumn("size", F.sum("n").over(by_part))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    here = F.col("part").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    return slots.join(ranges, here).select(
        *rows.columns, (F.col("slot") - F.col("first") + F.col("before")).alias("pos"), "size"
    )


def levels_above(size: Column) -> Column:
    """Levels of a binary tree above its leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def climb(nodes: DataFrame) -> DataFrame:
    """Hash groups of neighbouring nodes up to their ancestor one stride up.

    ``nodes`` has part, pos, digest, height (levels left to the root of its tree)
    and item.  A tree without levels left keeps its root.  Returns a row for each
    ancestor: part, pos, digest, height, the nodes below it and the levels between.
    """

    def paired(below: Column) -> Column:
        return F.transform(
            F.filter(below, lambda _, i: i % 2 == 0),
            lambda node, i: F.sha2(F.concat(node, F.coalesce(F.get(below, i * 2 + 1), F.lit(""))), 256),
        )

    members = F.array_sort(
        F.collect_list(F.struct("pos", "digest", "item")), lambda a, b: (a["pos"] - b["pos"]).cast("int")
    )
    steps = F.array_repeat(F.lit(0), F.least("height", F.lit(STRIDE)))
    levels = F.aggregate(
        steps,
        F.array(F.col("members.digest")),
        lambda done, _: F.concat(done, F.array(paired(F.element_at(done, -1)))),
    )
    groups = (
        nodes.groupBy("part", F.shiftright("pos", STRIDE).alias("up"), "height")
        .agg(members.alias("members"))
        .withColumn("levels", levels)
    )
    return stage(
        groups.select(
            "part",
            F.col("up").alias("pos"),
            F.element_at(F.element_at("levels", -1), 1).alias("digest"),
            F.greatest(F.col("height") - STRIDE, F.lit(0)).alias("height"),
            "members",
            "levels",
        ),
        "manifest-nodes",
    )


def spans(groups: DataFrame) -> DataFrame:
    """Every node below the ancestors of :func:`climb`, with the siblings on its way there."""

    def beside(level: Column, depth: Column) -> Column:
        at = F.call_function("shiftright", F.col("place"), depth)
        return F.struct(
            F.coalesce(F.get(level, at.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"),
            (at % 2 == 1).alias("left"),
        )

    return groups.select(
        "part", F.col("pos").alias("up"), "levels", F.posexplode("members").alias("place", "node")
    ).select(
        "part",
        F.col("node.pos").alias("pos"),
        F.col("part").alias("up_part"),
        "up",
        F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside).alias("siblings"),
        F.col("node.digest").alias("digest"),
        F.col("node.item").alias("item"),
    )


def reach_further(near: DataFrame, far: DataFrame) -> DataFrame:
    """Send nodes on from their ancestor to that one's own ancestor, with all siblings on the way."""
    ancestors = far.select(
        F.col("part").alias("of"),
        F.col("pos").alias("at"),
        F.col("up_part").alias("next_part"),
        F.col("up").alias("next"),
        F.col("siblings").alias("more"),
    )
    return near.join(ancestors, near.up_part.eqNullSafe(F.col("of")) & (near.up == F.col("at"))).select(
        "part",
        "pos",
        F.col("next_part").alias("up_part"),
        F.col("next").alias("up"),
        F.concat("siblings", "more").alias("siblings"),
        "digest",
        "item",
    )


def tallest(nodes: DataFrame) -> int:
    """Strides from the leaves to the root of the tallest tree, one at least."""
    height = nodes.agg(F.max("height")).first()[0] or 0
    return max(1, -(-height // STRIDE))


def prove(rows: DataFrame, part_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """Build the manifest of ``rows`` and the proof of each.

    Parts follow each other as UTF-8 bytes, null first; so do ids within a part,
    and rows with equal ids by digest.  Repeated rows are leaves of their own.  An empty
    table gives an empty result.  A proof has a hash of 64 digits for each level, so
    long texts don't matter here.

    Returns row (a struct of the row as it came), subroot, root and proof, an array
    of (digest, left) from the leaf up; digest is empty where a node has no sibling.
    """
    leaves = stage(
        rows.select(
            F.col(part_col).alias("part"),
            F.col(id_col).alias("id"),
            F.col(leaf_col).alias("digest"),
            F.struct("*").alias("item"),
        ),
        "manifest-leaves",
    )
    nodes = number_rows(leaves, ["id", "digest"]).withColumn("height", levels_above(F.col("size")))
    tables = []
    for _ in range(tallest(nodes)):
        groups = climb(nodes)
        tables.append(spans(groups))
        nodes = groups.select("part", "pos", "digest", "height", F.lit(None).alias("item"))
    subroots = nodes.select(F.col("part").alias("of"), F.col("digest").alias("subroot"))

    every = nodes.select(F.lit(0).alias("part"), F.col("part").alias("name"), "digest")
    ranked = number_rows(every, ["name"]).withColumn("height", levels_above(F.col("size")))
    nodes = ranked.withColumn("item", F.col("name"))
    for stride in range(tallest(nodes)):
        groups = climb(nodes)
        above = spans(groups)
        if stride == 0:
            # A part's root is where its leaves arrive.
            above = above.withColumn("part", F.col("item")).withColumn("pos", F.lit(0).cast("long"))
        tables.append(above)
        nodes = groups.select("part", "pos", "digest", "height", F.lit(None).alias("item"))
    root = nodes.select("digest").first()

    while len(tables) > 1:
        pairs = [tables[i : i + 2] for i in range(0, len(tables), 2)]
        joined = [reach_further(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
        # Ancestors are few; stored, their size is known when the leaves join them.
        tables = joined[:1] + [stage(t, "manifest-spans") for t in joined[1:]]
    return (
        tables[0]
        .join(subroots, F.col("part").eqNullSafe(F.col("of")))
        .select(
            F.col("item").alias("row"),
            "subroot",
            F.lit(root[0] if root else None).cast("string").alias("root"),
            F.col("siblings").alias("proof"),
        )
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents by language, each checked against its row.

    To show that changes are found, one more character is claimed for about every
    seventh document before its row is checked; those fail, all others pass.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = [F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in COLUMNS]
    leaves = table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        row_digest(COLUMNS).alias("leaf"),
        F.when(changed, row_digest(claimed)).alias("changed_leaf"),
    )
    found = F.coalesce("row.changed_leaf", "row.leaf")
    return (
        prove(leaves, "lang", "doc_id", "leaf")
        .withColumn("folded_root", fold(found, F.col("proof")))
        .select(
            "row.doc_id",
            "row.leaf",
            "subroot",
            "root",
            F.sha2(F.array_join("proof.digest", ""), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
