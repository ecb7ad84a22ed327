"""Header-list expressions for decoded report files.

Headers travel as ``ARRAY<STRING>`` in file order and records as
``MAP<STRING,STRING>``, so renaming a file's columns is an expression on
one row, never a schema change of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from bundle member header names.
DELETED_HEADER_CHARS = "!#$%^&*()[]-:₹,'/"


def drop_index_column(columns: Column) -> Column:
    """The header without its first column when that name is empty or ``Unnamed: 0``."""
    first = F.get(columns, 0)
    drop = (F.size(columns) > 0) & (first.isin("", "Unnamed: 0"))
    return F.when(drop, F.slice(columns, 2, F.greatest(F.size(columns) - 1, F.lit(0)))).otherwise(columns)


def index_column_dropped(columns: Column) -> Column:
    return (F.size(columns) > 0) & F.get(columns, 0).isin("", "Unnamed: 0")


def drop_containing(columns: Column, text: str) -> Column:
    """Names that do not contain ``text`` (case-sensitive)."""
    return F.filter(columns, lambda c: ~c.contains(text))


def containing(columns: Column, text: str) -> Column:
    return F.filter(columns, lambda c: c.contains(text))


OUTER_SPACE = r"(?U)^\s+|\s+$"


def clean_header(name: Column) -> Column:
    """A safe column name: strip, delete punctuation, spaces to ``_``,
    ``1``/``2`` to ``one``/``two``, ``_`` before a leading digit."""
    x = F.translate(F.regexp_replace(name, OUTER_SPACE, ""), DELETED_HEADER_CHARS, "")
    x = F.replace(x, F.lit(" "), F.lit("_"))
    x = F.replace(x, F.lit("1"), F.lit("one"))
    x = F.replace(x, F.lit("2"), F.lit("two"))
    return F.when(x.rlike("^[0-9]"), F.concat(F.lit("_"), x)).otherwise(x)


def dedupe_ignoring_case(names: Column) -> Column:
    """Add ``_2``, ``_3`` and so on to a name that was given out before, ignoring case."""

    def add(given: Column, name: Column) -> Column:
        taken = F.transform(given, lambda x: F.lower(x))
        numbered = F.transform(F.sequence(F.lit(2), F.size(given) + 2), lambda n: F.concat_ws("_", name, n.cast("string")))
        free = F.get(F.filter(numbered, lambda x: ~F.array_contains(taken, F.lower(x))), F.lit(0))
        return F.concat(given, F.array(F.when(F.array_contains(taken, F.lower(name)), free).otherwise(name)))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def clean_headers(columns: Column) -> Column:
    """Cleaned names of a header list; empty results become ``col_<position>``."""
    cleaned = F.transform(
        columns,
        lambda c, i: F.when(clean_header(c) == "", F.concat(F.lit("col_"), (i + 1).cast("string"))).otherwise(
            clean_header(c)
        ),
    )
    return dedupe_ignoring_case(cleaned)


def rename_record(record: Column, sources: Column, targets: Column) -> Column:
    """A record keyed by ``targets``, taking each value from the same position in ``sources``."""
    return F.map_from_arrays(targets, F.transform(sources, lambda s: F.try_element_at(record, s)))
