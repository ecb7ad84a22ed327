"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few statistics (lengths, repetition, letter case, symbols).
Each statistic is cut into bins and has a table with one addend per bin; some
pairs of statistics have a table over both.  Boosting fills the tables: it goes
round the statistics and adds a shallow tree on one of them at a time, then
does the same for the pairs that explain most of what is left.  A score is the sum
of looked-up addends, through the logistic function.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import table, whole

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
FOLDS = 5

BINS = 48
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
PAIR_ROUNDS = 60
RATE = 0.1
RIDGE = 2.0

FEATURES = (
    "log_chars",
    "log_words",
    "distinct_words",
    "top_word",
    "repeated_neighbours",
    "word_length",
    "capitals",
    "letters",
    "digits",
    "symbols",
    "symbols_at_word_ends",
    "words_without_letters",
    "distinct_lines",
    "words_per_stop",
)


def _byte_classes() -> np.ndarray:
    """For each byte the classes it counts for: space, capital, letter, digit, symbol, stop.

    Bytes outside ASCII belong to letters of other scripts, by far most often.
    """
    classes = np.zeros((256, 6), np.int64)
    for b in range(256):
        char = chr(b) if b < 128 else "x"
        classes[b] = (
            char.isspace(),
            char.isupper(),
            char.isalpha(),
            char.isdigit(),
            char.isprintable() and not char.isalnum() and char not in " .,;:?'\"-()",
            char in ".?!",
        )
    return classes


def text_features(text: str, classes: np.ndarray) -> list[float]:
    """The statistics of one whole text, in the order of ``FEATURES``."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    spaces, capitals, letters, digits, symbols, stops = np.bincount(data, minlength=256) @ classes
    words = text.split()
    counts = Counter(words)
    n = max(1, len(words))
    visible = max(1, len(data) - spaces)
    is_symbol, is_space = classes[:, 4].astype(bool), classes[:, 0].astype(bool)
    at_ends = np.count_nonzero(is_symbol[data[:-1]] & is_space[data[1:]]) + bool(len(data) and is_symbol[data[-1]])
    lines = text.split("\n")
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        len(text) / n,
        capitals / max(1, letters),
        letters / visible,
        digits / visible,
        symbols / visible,
        at_ends / n,
        sum(c for w, c in counts.items() if not any(map(str.isalnum, w))) / n,
        len(set(lines)) / len(lines),
        n / (1 + stops),
    ]


@dataclass
class Model:
    """Bin edges and tables of addends; untrained it scores every text 0.5."""

    edges: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(FEATURES))
    tables: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)] * len(FEATURES))
    coarse: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(FEATURES))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for i, (edges, addends) in enumerate(zip(self.edges, self.tables)):
            total += addends[np.searchsorted(edges, x[:, i], "right")]
        for (i, j), addends in zip(self.pairs, self.pair_tables):
            total += addends[
                np.searchsorted(self.coarse[i], x[:, i], "right"),
                np.searchsorted(self.coarse[j], x[:, j], "right"),
            ]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + RIDGE)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + RIDGE)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Addends per bin of the best tree of ``depth`` on the bins of one statistic."""
    if depth and len(gradient) > 1:
        left, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left, left_w) + _gain(gradient.sum() - left, weight.sum() - left_w)
        at = int(gains.argmax()) + 1
        if gains[at - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            return np.concatenate(
                [_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)]
            )
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and addends of the best tree with one cut on each statistic of a pair."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))

    def corners(s: np.ndarray) -> list[np.ndarray]:
        a, rows, columns = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1]
        return [a, rows - a, columns - a, s[-1, -1] - rows - columns + a]

    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    parts = list(zip(corners(g), corners(w)))
    gains = sum(_gain(a, b) for a, b in parts)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = [_leaf(a[i, j], b[i, j]) for a, b in parts]
    addends = np.empty_like(gradient)
    addends[: i + 1, : j + 1], addends[: i + 1, j + 1 :] = values[0], values[1]
    addends[i + 1 :, : j + 1], addends[i + 1 :, j + 1 :] = values[2], values[3]
    return float(gains[i, j] - _gain(g[-1, -1], w[-1, -1])), addends


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Train on statistics ``x`` and labels ``y`` (0 or 1); needs both labels to learn anything."""
    if len(y) == 0:
        return Model()
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Model(start=float(np.log(share / (1 - share))))
    model.edges = [_edges(column, BINS) for column in x.T]
    model.coarse = [_edges(column, PAIR_BINS) for column in x.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, (at, n) in enumerate(zip(bins, sizes)):
            gradient, weight = slopes()
            addends = RATE * _tree(np.bincount(at, gradient, n), np.bincount(at, weight, n))
            model.tables[i] += addends
            total += addends[at]

    cells = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T)]
    widths = [len(e) + 1 for e in model.coarse]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        gradient, weight = slopes()
        at, shape = cells[i] * widths[j] + cells[j], (widths[i], widths[j])
        n = shape[0] * shape[1]
        return np.bincount(at, gradient, n).reshape(shape), np.bincount(at, weight, n).reshape(shape)

    strength = {(i, j): _quadrants(*grid(i, j))[0] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(strength, key=strength.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((widths[i], widths[j])) for i, j in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for k, (i, j) in enumerate(model.pairs):
            addends = RATE * _quadrants(*grid(i, j))[1]
            model.pair_tables[k] += addends
            total += addends[cells[i], cells[j]]
    return model


def _matrix(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
    rows = [text_features(text.as_py(), classes) for text in texts]
    return np.array(rows, float).reshape(len(rows), len(FEATURES))


def fold(id_col: str | Column) -> Column:
    """A document's fold from its id; a null id counts as empty text."""
    return F.crc32(whole(F.col(id_col).cast("string"))) % FOLDS


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, sample_rows: int) -> Model:
    """Fit a model on labelled rows outside fold 0, ``sample_rows`` at most by order of a hash."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & (fold("doc_id") != 0))
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample_rows)
    )
    rows = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _byte_classes()
        for batch in batches:
            values = pa.array(list(_matrix(batch.column("text"), classes)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), values], ["quality", "x"])

    found = (
        rows.select("quality", "text")
        .mapInArrow(measure, "quality double, x array<double>")
        .orderBy("x", "quality")
        .limit(sample_rows)
        .toPandas()
    )
    if found.empty:
        return Model()
    return fit(np.stack(found["x"].to_numpy()), found["quality"].to_numpy())


def add_score(docs: DataFrame, model: Model, text_col: str, name: str) -> DataFrame:
    """``docs`` with the model's score of each whole text as column ``name``."""
    score = _scorer(model)
    return docs.withColumn(name, score(whole(F.col(text_col))))


def _scorer(model: Model) -> Callable[[Column], Column]:
    classes = _byte_classes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(texts, classes)), pa.float64())

    return score


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Score every row's text by a model trained on the labelled ones.

    Rows of fold 0 are held out from training.  Null texts count as empty and
    get the score of an empty text; rows that repeat get equal scores; labels
    other than 0 and 1 are ignored, and without any label every score is 0.5.
    Other columns are ignored; an empty table gives an empty result.

    Returns doc_id, held_out, score (0 to 1, higher is better), predicted.
    """
    model = train(docs, labels, id_col, text_col, sample_rows)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return add_score(rows, model, "text", "score").select(
        "doc_id",
        (fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, all columns as they are."""
    score = _scorer(train(docs, labels, id_col, text_col, sample_rows))
    return docs.where(score(whole(F.col(text_col))) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
