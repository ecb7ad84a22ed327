"""Removing passages that occur more than once, by distributed prefix doubling.

Strings are named by hashes, and a longer string by the names of the shorter ones
that cover it.  Spark groups the names; what is unique is settled, the rest goes on
to the next length, until the threshold is reached.

Doubling starts at half the threshold, and there only at sampled positions: each
string of full length looks at the half-length strings in it and takes the one with
the smallest hash.  Equal strings take the same one, so a string can only repeat if
its sample does.  Neighbours that take the same sample form a run, and the next
round names whole runs: where a run repeats, so do all strings in it.  Where a
sample stands in differing runs, these are cut into shorter ones, whose strings have
more in common, and at last into single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import table, whole
from mailyard.session import stage

LENGTH = 200

STEP = 0x5851F42D4C957F2D
MIX = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(0xFFFFFF)
# Texts are named in stretches, so that memory doesn't grow with a text.
STRETCH = 1 << 20
# Rows that leave a task at once.
BATCH = 1 << 17
RUN = ["place", "width", "at", "core", "first", "second"]


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base % 2**64, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class Names:
    """Hashes of all strings of one length in a run of bytes."""

    def __init__(self, size: int = STRETCH + 4 * LENGTH) -> None:
        self.up, self.down = _powers(STEP, size), _powers(pow(STEP, -1, 2**64), size)
        self.bytes = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)

    def of(self, data: np.ndarray, length: int) -> np.ndarray:
        """The name of the string that starts at each byte; equal strings have equal names."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.bytes[data] * self.up[: len(data)], out=sums[1:])
        names = (sums[length:] - sums[:-length]) * self.down[: len(data) - length + 1]
        names = (names ^ (names >> np.uint64(32))) * MIX
        return names ^ (names >> np.uint64(29))


def smallest_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` keys."""
    count = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:count], so_far[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text, and where they start, that together hold each string of ``length`` once."""
    for start in range(0, len(data) - length + 1, STRETCH):
        yield start, data[start : start + STRETCH + length - 1]


def half_of(length: int) -> int:
    """The length at which doubling starts: two such strings cover one of full length."""
    return -(-length // 2)


def half_names(part: np.ndarray, names: Names, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all half-length strings, and for each full string the place of its sample."""
    half = half_of(length)
    found = names.of(part, half)
    keys = (found & ~PLACE) | np.arange(len(found), dtype=np.uint64)
    return found, (smallest_in_windows(keys, length - half + 1) & PLACE).astype(np.int64)


def runs_of(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal samples start, and how many strings each has."""
    starts = np.flatnonzero(np.r_[True, samples[1:] != samples[:-1]])
    return starts, np.diff(np.r_[starts, len(samples)])


def bytes_of(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)


def from_stretches(
    texts: DataFrame, length: int, columns: list[str], find: Callable[..., list[np.ndarray]], known: str | None = None
) -> DataFrame:
    """row_key and the long ``columns`` that ``find`` makes of every stretch of every text.

    ``find`` gets the names, where the stretch starts, its bytes and the text's value
    in column ``known``.  Results leave in batches of about ``BATCH`` rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Names(STRETCH + 4 * length)
        for batch in batches:
            found: list[list[np.ndarray]] = []
            rows: list[np.ndarray] = []

            def collected() -> pa.RecordBatch:
                keys = batch.column("row_key").take(pa.array(np.concatenate(rows)))
                values = [pa.array(np.concatenate(column)) for column in zip(*found)]
                return pa.RecordBatch.from_arrays([keys, *values], ["row_key", *columns])

            waiting = 0
            for i, text in enumerate(batch.column("text")):
                of_text = batch.column(known)[i].values if known else None
                for start, part in stretches(bytes_of(text), length):
                    found.append([x.view(np.int64) for x in find(names, start, part, of_text)])
                    rows.append(np.full(len(found[-1][0]), i))
                    waiting += len(rows[-1])
                    if waiting >= BATCH:
                        yield collected()
                        found, rows, waiting = [], [], 0
            if waiting:
                yield collected()

    return texts.mapInArrow(run, ", ".join(["row_key binary", *(f"{c} long" for c in columns)]))


def sampled_names(texts: DataFrame, length: int) -> DataFrame:
    """Names of the sampled half-length strings of each text (row_key, name), once for each place."""

    def find(names: Names, start: int, part: np.ndarray, _: None) -> list[np.ndarray]:
        found, samples = half_names(part, names, length)
        return [found[samples[runs_of(samples)[0]]]]

    return from_stretches(texts, length, ["name"], find)


def named(
    found: np.ndarray, core: np.ndarray, places: np.ndarray, widths: np.ndarray, at: np.ndarray, length: int
) -> list[np.ndarray]:
    """Names (core, first, second) of runs of strings around the samples ``at``.

    A core is what all strings of a run share.  With the half-length strings at the start and
    at the end it covers the run, so together with their distances they name it.
    """
    distances = ((at - places) * (length + 1) + widths).astype(np.uint64)
    return [core, found[places] + distances * MIX, found[places + widths - 1 + length - half_of(length)]]


def run_names(texts: DataFrame, length: int) -> DataFrame:
    """Place, width, sample and name of all runs whose sample is in ``repeated``."""

    def find(names: Names, start: int, part: np.ndarray, repeated: pa.Array) -> list[np.ndarray]:
        found, samples = half_names(part, names, length)
        places, widths = runs_of(samples)
        open_ = np.isin(found[samples[places]].view(np.int64), repeated.to_numpy())
        places, widths = places[open_], widths[open_]
        at = samples[places]
        return [places + start, widths, at + start, *named(found, found[at], places, widths, at, length)]

    return from_stretches(texts, length, RUN, find, "repeated")


def shorter_run_names(texts: DataFrame, length: int, size: int) -> DataFrame:
    """Place, width, sample and name of the runs in ``split``, cut into runs of up to ``size`` strings.

    Cuts stand at fixed distances from the sample, so equal strings come into runs with equal
    cores, which are longer than those before.
    """

    def find(names: Names, start: int, part: np.ndarray, split: pa.Array) -> list[np.ndarray]:
        places, widths, at = (split.field(c).to_numpy() for c in ("place", "width", "at"))
        here = (places >= start) & (places < start + STRETCH)
        places, widths, at = places[here] - start, widths[here], at[here] - start
        if not len(places):
            return [np.empty(0, np.int64)] * len(RUN)
        each = np.repeat(places - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        of_each = np.repeat(at, widths)
        # The last place that a whole run of this size has.
        ends = of_each - (of_each - each) // size * size
        starts, widths = runs_of(ends + of_each * (length + 1))
        places, at, ends = each[starts], of_each[starts], ends[starts]
        found = names.of(part, half_of(length))
        core = found[ends] * MIX + found[ends - size + 1 + length - half_of(length)]
        return [places + start, widths, at + start, *named(found, core, places, widths, at, length)]

    return from_stretches(texts, length, RUN, find, "split")


def covered(places: np.ndarray, widths: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which bytes the strings of ``length`` in these runs cover."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, places, 1)
    np.add.at(change, places + widths - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def judged(runs: DataFrame) -> DataFrame:
    """row_key, place, width and at of runs that aren't settled as unique.

    ``repeats`` marks runs that stand somewhere else too.  Of runs with equal cores that
    differ otherwise, one of each kind is marked ``split``: parts of them may be equal.
    """
    name = ["core", "first", "second"]
    one = F.xxhash64("row_key", "place")
    kinds = runs.groupBy(*name).agg(F.count("*").alias("times"), F.min(one).alias("one"))
    counts = kinds.groupBy("core").agg(F.count("*").alias("kinds"))
    known = kinds.join(counts, "core").where("times > 1 or kinds > 1")
    repeats, split = F.col("times") > 1, (F.col("kinds") > 1) & (F.col("one") == one)
    marked = runs.join(known, name).select("row_key", "place", "width", "at", repeats.alias("repeats"), split.alias("split"))
    return stage(marked.where("repeats or split"), "judged")


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """row_key, place and width of runs of strings that all start somewhere else too.

    ``texts`` has row_key and text.  Each round is stored in the shared checkpoint folder.
    """
    samples = stage(sampled_names(texts, length), "samples")
    repeated = samples.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name")
    open_ = samples.join(repeated, "name").groupBy("row_key").agg(F.collect_set("name").alias("repeated"))
    rounds = [judged(stage(run_names(texts.join(open_, "row_key"), length), "runs"))]
    for size in (isqrt(half_of(length)), 1):
        split = rounds[-1].where("split").groupBy("row_key")
        split = split.agg(F.collect_list(F.struct("place", "width", "at")).alias("split"))
        rounds.append(judged(stage(shorter_run_names(texts.join(split, "row_key"), length, size), "runs")))
    return reduce(DataFrame.union, [r.where("repeats").select("row_key", "place", "width") for r in rounds])


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are read as UTF-8; strings do not cross texts, may overlap, and are
    judged on the texts as they come in.  Of a repeated text all rows lose the
    passage, the first one too.  Null texts count as empty and texts shorter than
    ``length`` stay whole.  Very long texts are named stretch by stretch and treated
    like others.  Other columns are ignored; an empty table gives an empty result.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and
    kept (the remaining bytes).
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    # Copies of a text have keys of their own, so that they don't meet in one task.
    row = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), F.col("text"))
    texts = texts.withColumn("row_key", F.unhex(F.md5(row)))
    runs = repeated_runs(texts.select("row_key", "text"), length)
    gone_runs = runs.groupBy("row_key").agg(F.collect_set(F.struct("place", "width")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                data = bytes_of(text)
                gone = np.zeros(len(data), bool)
                if found.is_valid:
                    places, widths = (found.values.field(c).to_numpy() for c in ("place", "width"))
                    gone = covered(places, widths, len(data), length)
                kept = data[~gone].tobytes()
                starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
                rows.append((len(data), int(gone.sum()), int(starts), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(gone_runs, "row_key", "left").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of 200 bytes that repeat."""
    return remove_repeats(table(spark, tables_dir, "documents")).drop("kept")
