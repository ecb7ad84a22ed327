"""How filters of documents interact, whatever their order.

Filters that run one after another hide each other: a document that two of them
would remove counts for the first.  The audit shows for every order what each
step removes, and what it would have removed had it come first.

Spark reduces the documents of each part to counts by failure mask: which
filters a document fails.  From its counts each part builds a decision diagram
with a level for every filter, whose nodes carry the counts below them.  The path
on which all filters pass gives the steps of one order.  Swapping two
neighbouring levels gives the diagram of the next order, so that all orders are
reached without building a diagram anew.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import table, whole

MOST_FILTERS = 7
WORD = r"[^\x20\x09-\x0D]+"
STEP_COLUMNS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)

Counts = tuple[int, int, int]
NONE: Counts = (0, 0, 0)


class Diagram:
    """Decision diagram over filters; a node's counts are (documents, good, toxic).

    A node is (counts, passing node, failing node), a leaf (counts, None, None).
    Equal nodes are one object, so parts of the diagram that agree are shared.
    """

    def __init__(self, filters: str, counts: Mapping[int, Counts]):
        self.order = list(filters)
        self._nodes: dict = {}
        self.root = self._build(counts, 0, 0)

    def _build(self, counts: Mapping[int, Counts], level: int, mask: int) -> tuple:
        if level == len(self.order):
            return self._node(counts.get(mask, NONE))
        passing = self._build(counts, level + 1, mask)
        return self._node(None, passing, self._build(counts, level + 1, mask | 1 << level))

    def _node(self, counts: Counts | None, passing: tuple | None = None, failing: tuple | None = None) -> tuple:
        if counts is None:
            counts = tuple(a + b for a, b in zip(passing[0], failing[0]))
        key = (counts, id(passing), id(failing))
        return self._nodes.setdefault(key, (counts, passing, failing))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below; all other levels stay."""

        def exchanged(node: tuple, depth: int) -> tuple:
            _, passing, failing = node
            if depth < level:
                return self._node(None, exchanged(passing, depth + 1), exchanged(failing, depth + 1))
            return self._node(
                None, self._node(None, passing[1], failing[1]), self._node(None, passing[2], failing[2])
            )

        self.root = exchanged(self.root, 0)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """(filter, counts kept, counts removed) down the path on which all filters pass."""
        node = self.root
        for name in self.order:
            _, passing, failing = node
            yield name, passing[0], failing[0]
            node = passing


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap so that all orders of ``n`` filters come by once.

    The last filter wanders through the others, which move on by one swap at
    each of its turns.
    """
    if n < 2:
        return
    down = True
    others = neighbour_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        turn = next(others, None)
        if turn is None:
            return
        # With the last filter in front, the others stand one level lower.
        yield turn + 1 if down else turn
        down = not down


def all_orders(part: str, filters: str, counts: Mapping[int, Counts]) -> Iterator[tuple]:
    """Rows of :func:`audit` for one part, from its counts by failure mask."""
    diagram = Diagram(filters, counts)
    fails = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, NONE)[0] for i, f in enumerate(filters)}
    orders = [("".join(diagram.order), list(diagram.steps()))]
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        orders.append(("".join(diagram.order), list(diagram.steps())))
    shares = dict.fromkeys(filters, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            shares[name] += removed[0]
    for order, steps in orders:
        for number, (name, kept, removed) in enumerate(steps, 1):
            yield (
                part, order, number, kept[0], removed[0], fails[name] - removed[0],
                alone[name], removed[1], removed[2], shares[name],
            )


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    checks: Mapping[str, Column],
    id_col: str,
    text_col: str,
    part_col: str,
) -> DataFrame:
    """Documents, good ones and toxic ones by part and failure mask."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(checks.values())]
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(whole(text_col), 256)).alias("digest"),
        sum(bits, F.lit(0)).alias("mask"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    # Joined by id as well, so a text with many copies is no hot key.
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first")).where("first is not null")
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return (
        rows.join(firsts, (F.col("id") == F.col("first")) & (F.col("digest") == F.col("same")), "left")
        .join(marks, F.col("id") == F.col("of"), "left")
        .withColumn("mask", F.col("mask") + F.when(copy, 1 << len(checks)).otherwise(0))
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def audit(
    docs: DataFrame,
    labels: DataFrame,
    checks: Mapping[str, Column],
    copies: str = "E",
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """What every filter removes at its step, for each part and order of the filters.

    ``checks`` maps one-letter names to the condition on which a document fails,
    true or false for every row; ``copies`` names the last filter, which a document
    fails if one with a smaller id has the same text.  Rows that repeat an id and
    its text are no copies of each other; nor does a row without id take part in
    that.  ``labels`` has doc_id, quality and toxic; repeated labels count once, 1
    before 0.  Null texts count as empty, a null part as an empty string.  Whole texts
    are read, however long.  Other columns are ignored; an empty table gives an empty result.

    Returns part, filter_order, step, and the counts kept, removed, redundant (fail
    the filter, but were gone before), unique_fails (fail no other), good_lost,
    toxic_lost and shapley (removed by the filter over all orders).
    """
    filters = "".join(checks) + copies
    if len(set(filters)) != len(checks) + 1 or len(filters) > MOST_FILTERS:
        raise ValueError(f"filters need different one-letter names, {MOST_FILTERS} at most")

    def orders(cells: pd.DataFrame) -> pd.DataFrame:
        counts = {m: (n, g, t) for m, n, g, t in cells[["mask", "n", "good", "toxic"]].itertuples(index=False)}
        return pd.DataFrame(list(all_orders(cells["part"].iloc[0], filters, counts)))

    counts = failure_counts(docs, labels, checks, id_col, text_col, part_col)
    return counts.groupBy("part").applyInPandas(orders, STEP_COLUMNS)


def text_checks(text_col: str = "text") -> dict[str, Column]:
    """Failure conditions of the usual text filters.

    A: under 200 words; B: under half of the words are distinct; C: capitals
    A-Z are over 2% of all characters; D: holds a symbol of markup or code.
    """
    text = whole(text_col)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of the text filters and the copy filter over the documents of each source."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return audit(docs, labels, text_checks())
