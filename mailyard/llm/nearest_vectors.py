"""Nearest vectors by multi-index hashing of binary codes.

Vectors become binary codes: rotations learned on a sample turn them so that the
signs of their coordinates say most about where they point, and near vectors
differ in few bits.  A code is cut into substrings of 16 bits, each with an index
of its own.  If two codes differ in few bits, some substring differs in hardly
any, so looking up all substrings that are that close finds every code within
the radius.  The inner products of those vectors then decide.

The index is spread over blocks of rows.  Each block answers all queries for its
own rows, and the best answers of all blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.frames import table

SUBSTRING = 16
ROTATIONS = 2
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 500
# Share of the true neighbours in the sample that the radius covers.
COVER = 0.97
LARGEST_BLOCK = 1 << 20
QUERIES_AT_ONCE = 1000


@dataclass
class Coder:
    """Turns vectors into codes; ``longest`` is the largest length of a vector in the index."""

    longest: float
    middle: np.ndarray
    rotations: np.ndarray

    def __call__(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        bits = (level(vectors, self.longest, queries) - self.middle) @ self.rotations > 0
        packed = np.packbits(bits, axis=1)
        packed = np.pad(packed, ((0, 0), (0, packed.shape[1] % 2)))
        return np.ascontiguousarray(packed).view(np.uint16)


def level(vectors: np.ndarray, longest: float, queries: bool) -> np.ndarray:
    """Unit vectors whose angle to a query's orders rows as the inner product does.

    Rows get one more coordinate that fills them up to the length of the longest; queries have 0 there.
    """
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    if queries:
        return np.hstack([vectors / lengths, np.zeros_like(lengths)])
    lengths = lengths / longest
    return np.hstack([vectors / longest, np.sqrt(np.maximum(0, 1 - lengths**2))])


def learn_rotation(centred: np.ndarray, bits: int, seed: int, rounds: int = 30) -> np.ndarray:
    """Projection to ``bits`` coordinates whose signs stay as close to them as can be."""
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        signs = np.where(flat @ turn > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(flat.T @ signs)
        turn = left @ right
    return axes @ turn


def distances(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, longest: float, k: int, n_rows: int) -> tuple[Coder, int]:
    """The coder and the radius that covers the ``k`` nearest of ``n_rows``, as far as a sample tells."""
    flat = level(sample, longest, queries=False)
    middle = flat.mean(axis=0)
    bits = min(64, sample.shape[1])
    coder = Coder(
        longest, middle, np.hstack([learn_rotation(flat - middle, bits, seed) for seed in range(ROTATIONS)])
    )
    queries = sample[:SAMPLE_QUERIES]
    codes, asked = coder(sample, queries=False), coder(queries, queries=True)
    nearest = max(1, round(k * len(sample) / n_rows))
    apart = []
    for i, query in enumerate(queries):
        scores = sample @ query
        scores[i] = -np.inf
        best = np.argsort(-scores)[: min(nearest, len(sample) - 1)]
        apart.append(distances(asked[i], codes[best]))
    apart = np.concatenate(apart)
    return coder, int(np.quantile(apart, COVER, method="higher")) if len(apart) else 0


class CodeIndex:
    """Rows of one block, found by substrings of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        values = np.arange((1 << SUBSTRING) + 1)
        self.orders = [np.argsort(part, kind="stable") for part in codes.T]
        self.starts = [np.searchsorted(part[o], values) for part, o in zip(codes.T, self.orders)]
        flips = np.arange(1 << SUBSTRING, dtype=np.uint16)
        weight = np.bitwise_count(flips)
        self.flips = flips[np.argsort(weight, kind="stable")]
        self.up_to = np.cumsum(np.bincount(weight))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        Of m substrings, a code at distance r = a * m + b has at most a flips in one of
        the first b + 1, or at most a - 1 in one of the others.
        """
        few, rest = divmod(radius, len(code))
        found = np.zeros(len(self.ids), bool)
        for i, part in enumerate(code):
            most = few if i <= rest else few - 1
            if most < 0:
                continue
            near = self.flips[: self.up_to[min(most, SUBSTRING)]] ^ part
            first = self.starts[i][near]
            size = self.starts[i][near.astype(np.int64) + 1] - first
            first, size = first[size > 0], size[size > 0]
            ends = np.cumsum(size)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)
            found[self.orders[i][places]] = True
        rows = np.flatnonzero(found)
        return rows[distances(code, self.codes[rows]) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, radius: int, k: int) -> tuple:
        """Ids and scores of the ``k`` best rows, the query's own left out.

        Where a radius holds fewer than ``k`` rows, wider ones follow.
        """
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k or radius >= SUBSTRING * len(code):
                break
            radius += len(code)
        # Row by row, so that equal vectors get equal scores.
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Neighbouring rows of a batch with equal block and role."""
    block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
    edges = [0, *cuts.tolist(), len(block)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield int(block[start]), bool(asks[start]), batch.slice(start, end - start)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` marks.

    The rotations and the radius are learned on about ``SAMPLE_ROWS`` rows; every row
    is indexed.  Null or zero vectors, those with null or non-finite components, rows
    without id, and vectors of another length than most take no part.  Rows that
    share the query's id count as the query's own; other repeated vectors are all
    returned, ties by smaller id.  Fewer rows than ``k`` are all returned.  Other
    columns are ignored; an empty table gives an empty result.

    Returns query_id, rank from 1, vec_id and score.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "dims").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, n_rows, longest = most
    rows = rows.where(F.size("vector") == dims)
    sampled = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(n_rows)) < SAMPLE_ROWS).select("vector")
    sample = matrix(sampled.toArrow()["vector"].combine_chunks())
    if len(sample) == 0:
        sample = np.eye(1, dims)
    coder, radius = learn_codes(sample, longest, k, n_rows)

    # More blocks mean more copies of the queries, fewer mean larger ones: both grow with the root.
    blocks = max(math.ceil(math.sqrt(n_rows) / 32), math.ceil(n_rows / LARGEST_BLOCK))
    home = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    indexed = rows.select(home.alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.where("query").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "vector"
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, index = None, [], None
        for batch in batches:
            for block, asks, run in runs(batch):
                ids, found = run["id"].to_numpy(), matrix(run["vector"])
                if block != here:
                    here, parts, index = block, [], None
                if not asks:
                    parts.append((ids, found))
                    continue
                if index is None:
                    if not parts:
                        continue
                    own, stored = (np.concatenate(p) for p in zip(*parts))
                    index, parts = CodeIndex(own, stored, coder(stored, queries=False)), []
                for start in range(0, len(ids), QUERIES_AT_ONCE):
                    some = slice(start, start + QUERIES_AT_ONCE)
                    codes = coder(found[some], queries=True)
                    best = [index.nearest(*q, radius, k) for q in zip(ids[some], found[some], codes)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(ids[some], [len(b[0]) for b in best])),
                            pa.array(np.concatenate([b[0] for b in best])),
                            pa.array(np.concatenate([b[1] for b in best])),
                        ],
                        names=["query_id", "vec_id", "score"],
                    )

    found = (
        indexed.unionByName(asked)
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "asks")
        .mapInArrow(answer, "query_id long, vec_id long, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
