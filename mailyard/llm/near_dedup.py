"""Near duplicates by order MinHash.

A text is its sequence of five-word shingles, each labelled with how often it
occurred before, so that no label repeats.  A sketch takes the few labels that
are smallest under one hash function, in the order of the text: two texts share it
when they agree in words and order.  An alignment within a band decides whether
two such texts are linked, and links are followed to classes.  First the texts of a
sketch are compared with one leader, which joins most of a large group; then all
that are still in different classes are compared with each other, in blocks.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import drop_losers, table, whole
from mailyard.session import stage

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
LABELS_PER_SKETCH = 4
# Texts that are compared at once: so many shingles, each text counting as BINS more.
BLOCK = 2**18
BINS = 256

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def normal_words(text: str) -> list[bytes]:
    """The words in lower case; where a text has none, what stands between white space."""
    text = text.lower()
    return [w.encode("utf-8", "replace") for w in WORD.findall(text) or text.split()]


def labelled_shingles(words: list[bytes]) -> np.ndarray:
    """A hash for each shingle and the number of its earlier occurrences, in text order.

    Texts of fewer words than a shingle have one shingle, empty ones none.
    """
    codes = mixed(np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1))
    width = min(WORDS, len(codes))
    if not width:
        return codes
    shingles = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        shingles = shingles * MIX + codes[i : i + len(shingles)]
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    seen = np.arange(len(ranked)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
    labels = np.empty_like(shingles)
    labels[order] = ranked + seen.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mixed(labels)


def order_sketches(labels: np.ndarray) -> np.ndarray:
    """One number per hash function for its smallest labels in text order."""
    found = np.empty(SKETCHES if len(labels) else 0, np.uint64)
    for i in range(len(found)):
        ranks = mixed(labels * SEEDS[i])
        if len(ranks) > LABELS_PER_SKETCH:
            chosen = labels[np.sort(np.argpartition(ranks, LABELS_PER_SKETCH)[:LABELS_PER_SKETCH])]
        else:
            chosen = labels
        found[i] = reduce(lambda a, b: (a * int(MIX) + int(b)) % 2**64, chosen, i + 1)
    return found.view(np.int64)


def longest_rise(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if np.all(places[1:] > places[:-1]):
        return len(places)
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def aligned_share(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two texts share in the same order, of all that either has.

    Labels occur once in each text, so aligning them is finding the longest
    rising run of places.  Texts at ``least`` or more differ in so few shingles that
    no pair of places in their alignment is further apart than the band.
    """
    total = len(one) + len(other)
    # The quotient may come out just below a whole number that it equals.
    band = int(total * (1 - least) / (1 + least) + 1e-9)
    if abs(len(one) - len(other)) > band:
        return 0.0
    _, here, there = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    near = np.abs(here - there) <= band
    here, there = here[near], there[near]
    common = longest_rise(there[np.argsort(here)])
    return common / max(1, total - common)


def links_between(
    labels: list[np.ndarray], roots: np.ndarray, sides: np.ndarray, least: float = SIMILARITY
) -> list[tuple[int, int]]:
    """Pairs of places whose texts align to ``least`` or more, enough to join all that do.

    Texts of one root are joined already.  Where there are two sides, only texts
    of different sides are compared.  Two texts share no more labels than their
    counts by the labels' last bits have in common, which rules out most pairs.
    """
    found = []
    roots = roots.copy()
    sizes = np.array([len(x) for x in labels])
    counts = np.stack([np.bincount(x & (BINS - 1), minlength=BINS) for x in labels]).astype(np.int32)
    one_side = len(np.unique(sides)) == 1
    for i in range(len(labels) - 1):
        rest = slice(i + 1, None)
        others = i + 1 + np.flatnonzero((roots[rest] != roots[i]) & (one_side | (sides[rest] != sides[i])))
        needed = (sizes[others] + sizes[i]) * least / (1 + least) - 1e-6
        for j in others[np.minimum(counts[others], counts[i]).sum(axis=1) >= needed].tolist():
            if roots[i] != roots[j] and aligned_share(labels[i], labels[j], least) >= least:
                found.append((i, j))
                roots[roots == roots[j]] = roots[i]
    return found


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, digest, text_key (equal for texts with equal words), length in shingles and sketches.

    ``docs`` has doc_id, digest and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths, found = [], [], []
            for text in batch.column("text"):
                words = normal_words(text.as_py())
                keys.append(hashlib.md5(b" ".join(words)).digest())
                labels = labelled_shingles(words)
                lengths.append(len(labels))
                found.append(order_sketches(labels))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("digest"),
                    pa.array(keys, pa.binary()),
                    pa.array(lengths, pa.int64()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["doc_id", "digest", "text_key", "length", "sketches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, digest binary, text_key binary, length long, sketches array<long>")


def sequences(texts: DataFrame) -> DataFrame:
    """text_key and its labels, shortened to 32 bits, of text_key and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                labelled_shingles(normal_words(t.as_py())).astype(np.uint32).view(np.int32)
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array(found, pa.list_(pa.int32()))], ["text_key", "labels"]
            )

    return texts.mapInArrow(run, "text_key binary, labels array<int>")


def shared_sketches(texts: DataFrame) -> DataFrame:
    """bucket, its size n, text_key and length for every sketch that more than one text has."""
    members = texts.select(F.explode("sketches").alias("bucket"), "text_key", "length")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(shared, "bucket")


def led_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a member of a bucket and its leader.

    The member that meets the most texts over all its buckets leads: the original of
    many edited copies is more like each of them than they are like each other.
    """
    met = members.groupBy("text_key").agg(F.sum("n").alias("met"))
    leaders = (
        members.join(met, "text_key")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", "text_key")).alias("leader"))
        .select("bucket", F.col("leader.text_key").alias("leader"))
    )
    return (
        members.join(leaders, "bucket")
        .where(F.col("text_key") != F.col("leader"))
        .select(F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b"))
        .distinct()
    )


def meetings(placed: DataFrame) -> DataFrame:
    """bucket, one, other, side, text_key and root: blocks of texts to compare with each other.

    Every two members of a bucket that have different roots meet.  Classes that fill a
    block have blocks of their own, which needn't meet, and the others share some.
    """
    weight = F.col("length") + BINS
    shared = F.lit(b"")
    classes = placed.groupBy("bucket", "root").agg(F.sum(weight).alias("weight"))
    small = F.col("weight") < BLOCK
    buckets = classes.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum(F.when(small, F.col("weight"))).alias("rest")
    )
    parts = classes.join(buckets.where("classes > 1"), "bucket").select(
        "bucket",
        "root",
        F.when(small, shared).otherwise(F.col("root")).alias("of"),
        F.ceil(F.when(small, F.col("rest")).otherwise(F.col("weight")) / BLOCK).alias("parts"),
    )
    block = F.struct("of", F.pmod(F.xxhash64("text_key"), "parts").alias("part"))
    seated = placed.join(parts, ["bucket", "root"]).select("bucket", "text_key", "root", block.alias("block"))
    blocks = seated.select("bucket", "block").distinct()
    met = blocks.join(blocks.withColumnRenamed("block", "with"), "bucket").where(
        (F.col("block.of") == shared) | (F.col("block.of") != F.col("with.of"))
    )
    return seated.join(met, ["bucket", "block"]).select(
        "bucket",
        F.least("block", "with").alias("one"),
        F.greatest("block", "with").alias("other"),
        (F.col("block") < F.col("with")).alias("side"),
        "text_key",
        "root",
    )


def links_in_blocks(placed: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all members of a bucket that align to ``least`` or more."""

    def run(met: pa.Table) -> pa.Table:
        keys = met.column("text_key").to_pylist()
        numbers = {root: i for i, root in enumerate(set(met.column("root").to_pylist()))}
        found = links_between(
            [x.values.to_numpy() for x in met.column("labels")],
            np.array([numbers[root] for root in met.column("root").to_pylist()]),
            met.column("side").to_numpy(),
            least,
        )
        pairs = [sorted((keys[i], keys[j])) for i, j in found]
        return pa.table(
            [pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.binary())], ["a", "b"]
        )

    key = F.xxhash64("bucket", "one", "other").alias("meeting")
    return (
        meetings(placed)
        .select(key, "side", "text_key", "root")
        .join(labels, "text_key")
        .groupBy("meeting")
        .applyInArrow(run, "a binary, b binary")
    )


def aligned(pairs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts align to ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others = batch.column("one"), batch.column("other")
            good = [
                aligned_share(x.values.to_numpy(), y.values.to_numpy(), least) >= least
                for x, y in zip(ones, others)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (
        pairs.join(labels.select(F.col("text_key").alias("b"), F.col("labels").alias("other")), "b")
        .join(labels.select(F.col("text_key").alias("a"), F.col("labels").alias("one")), "a")
        .select("a", "b", "one", "other")
        .mapInArrow(run, "a binary, b binary")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest member (root) of each connected component, for every linked node.

    Each round gives a node the smallest root among its neighbours' and its
    own, and then the root of that root, so chains shorten by more than half;
    it ends when no root changes.
    """
    ends = F.explode(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("to")) for x in "ab" for y in "ab"]))
    both = stage(links.select(ends.alias("link")).select("link.*").distinct())
    roots = both.groupBy("node").agg(F.min("to").alias("root"))
    while True:
        near = both.join(roots.withColumnRenamed("node", "to"), "to").groupBy("node")
        near = near.agg(F.min("root").alias("near"), F.min(F.when(F.col("to") == F.col("node"), F.col("root"))).alias("old"))
        further = near.select(F.col("node").alias("near"), F.col("near").alias("root"))
        moved = stage(near.join(further, "near").select("node", "old", "root"))
        roots = moved.drop("old")
        if not moved.where(F.col("old") != F.col("root")).limit(1).count():
            return roots


def link_classes(members: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """The root of every text that is linked to another."""
    led = stage(aligned(led_pairs(members), labels, similarity))
    roots = components(led).withColumnRenamed("node", "text_key")
    placed = stage(
        members.join(roots, "text_key", "left").select(
            "bucket", "text_key", "length", F.coalesce("root", "text_key").alias("root")
        )
    )
    return components(led.union(stage(links_in_blocks(placed, labels, similarity))))


def classify(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """doc_id, digest (of the text as it is), class_id, class_size and kept for every row."""
    source = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text")).withColumn(
        "digest", text_digest(F.col("text"))
    )
    rows = stage(
        sketch(source.select("doc_id", "digest", "text"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    texts = stage(
        rows.groupBy("text_key").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "digest")).alias("first"),
            F.count("*").alias("copies"),
            F.first("length").alias("length"),
            F.first("sketches").alias("sketches"),
        )
    )
    members = stage(shared_sketches(texts))
    compared = texts.join(members.select("text_key").distinct(), "text_key").select(
        "text_key", F.col("first.doc_id").alias("of"), F.col("first.digest").alias("with")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("with"))
    labels = stage(
        sequences(source.join(compared, same).select("text_key", "text")).dropDuplicates(["text_key"])
    )
    roots = link_classes(members, labels, similarity)
    placed = texts.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "first", "copies", F.coalesce("root", "text_key").alias("root")
    )
    classes = placed.groupBy("root").agg(F.min("first").alias("best"), F.sum("copies").alias("class_size"))
    named = placed.select("text_key", "root").join(classes, "root").drop("root")
    return rows.join(named, "text_key").select(
        "doc_id",
        "digest",
        F.col("best.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
    )


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(whole(text), 256))


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The class of near copies of every row of ``docs``.

    Texts are linked when at least ``similarity`` of their five-word shingles agree in
    order; case and punctuation don't count.  Classes are what links connect;
    the row with the smallest id stays, null ids last, and of rows that tie one.
    Null texts count as empty; texts without words equal only each other.  Rows
    that repeat are in one class.  Other columns are ignored; an empty table gives an
    empty result.

    Returns doc_id, class_id (doc_id of the row that stays), class_size, kept.
    """
    return classify(docs, id_col, text_col, similarity).drop("digest")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The rows of ``docs`` that :func:`find_near_copies` keeps, all columns as they are."""
    decided = classify(docs, id_col, text_col, similarity)
    return drop_losers(docs, decided, F.col(id_col), text_digest(F.col(text_col)))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies over all documents."""
    return find_near_copies(table(spark, tables_dir, "documents"))
