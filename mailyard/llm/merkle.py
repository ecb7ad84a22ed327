"""Document fingerprints as hash trees.

A text is cut into sections at blank lines, sections into paragraphs at line
breaks, and paragraphs into pieces of a few words.  Pieces are hashed, and every
node above is the hash of the nodes below it.  Equal roots mean equal texts;
where roots differ, only the branches that differ hold an edit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.frames import table, whole

SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
# Up to four words, fewer at the end of a sentence; words over 32 characters are cut.
PIECE = r"(?:\S{0,31}[^\s.!?]\s+){0,3}\S{1,32}\s*|\s+"
RANGES_PER_PARTITION = 8


def hash_tree(text: str | Column) -> Column:
    """Hashes of all pieces, nested by section and paragraph."""
    return F.transform(
        F.split(whole(text), SECTION_END),
        lambda section: F.transform(
            F.split(section, PARAGRAPH_END),
            lambda paragraph: F.transform(
                F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)
            ),
        ),
    )


def root(tree: Column) -> Column:
    """The root hash: 32 hex digits."""

    def node(below: Column) -> Column:
        return F.sha2(F.array_join(below, " "), 256)

    return F.substring(
        node(
            F.transform(
                tree,
                lambda section: node(
                    F.transform(section, lambda paragraph: node(paragraph.cast("array<string>")))
                ),
            )
        ),
        1,
        32,
    )


def fingerprint(text: str | Column) -> Column:
    """Struct of a text's root and its branches, pieces shortened to 31 bits."""
    return _fingerprint(hash_tree(text))


def _fingerprint(tree: Column) -> Column:
    short = F.transform(
        tree,
        lambda section: F.transform(
            section,
            lambda paragraph: F.transform(paragraph, lambda piece: piece.bitwiseAND(0x7FFFFFFF).cast("int")),
        ),
    )
    return F.struct(root(tree).alias("root"), short.alias("branches"))


def written(print_: Column) -> Column:
    """The root and the branches: six hex digits a piece, ``.`` between paragraphs, ``/`` between sections."""

    def digits(piece: Column) -> Column:
        return F.substring(F.hex(piece.bitwiseAND(0xFFFFFF) + 0x1000000), 2, 6)

    sections = F.transform(
        print_["branches"],
        lambda section: F.array_join(
            F.transform(section, lambda paragraph: F.array_join(F.transform(paragraph, digits), "")), "."
        ),
    )
    return F.concat_ws(":", print_["root"], F.array_join(sections, "/"))


def pieces(print_: Column) -> Column:
    return F.flatten(F.flatten(print_["branches"]))


def likeness(one: Column, other: Column) -> Column:
    """1 for equal roots, else the share of pieces that two fingerprints have in common.

    Pieces count once wherever they stand, or each time where both have
    them in the same place, whichever gives more: the second sees what texts
    share that repeat few pieces over and over.
    """

    def share(common: Column, a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(2.0 * common, F.size(a) + F.size(b)), F.lit(0.0))

    ours, theirs = pieces(one), pieces(other)
    in_place = F.size(F.filter(F.zip_with(ours, theirs, lambda a, b: a == b), lambda same: same))
    once, others_once = F.array_distinct(ours), F.array_distinct(theirs)
    anywhere = F.size(F.array_intersect(once, others_once))
    return F.when(one["root"] == other["root"], 1.0).otherwise(
        F.greatest(share(in_place, ours, theirs), share(anywhere, once, others_once))
    )


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Where two hash trees differ: (section, paragraph), from 0, of ``one`` without its equal in ``other``."""
    theirs = F.flatten(other)
    return F.flatten(
        F.transform(
            one,
            lambda section, i: F.filter(
                F.transform(
                    section,
                    lambda paragraph, j: F.when(
                        ~F.array_contains(theirs, paragraph), F.struct(i.alias("section"), j.alias("paragraph"))
                    ),
                ),
                lambda place: place.isNotNull(),
            ),
        )
    )


def id_ranges(docs: DataFrame, id_col: str, ranges: int) -> list[int]:
    """First ids of at most ``ranges`` ranges with about as many rows each."""
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx(id_col, shares, 20 * ranges)).first()[0]
    return sorted(set(found or []))


def with_next(docs: DataFrame, id_col: str, order: list[Column], value: Column) -> DataFrame:
    """Add ``next``: ``value`` of the row with the next id; after the last comes the first.

    Ids are dealt into ranges of about equal size.  The first row of each
    range is also sent to the range before it, so that no range needs
    another's rows and each text is shuffled once.  Null ids come last.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = id_ranges(docs, id_col, RANGES_PER_PARTITION * partitions) or [0]
    step = math.isqrt(len(firsts)) + 1
    shelves = [firsts[i : i + step] for i in range(0, len(firsts), step)]
    key = F.coalesce(F.col(id_col), F.lit(firsts[-1]))

    def up_to(values: Column) -> Column:
        return F.greatest(F.size(F.filter(values, lambda first: first <= key)), F.lit(1))

    shelf_no = up_to(F.lit([s[0] for s in shelves]))
    shelf = F.element_at(F.array(*[F.lit(s) for s in shelves]), F.col("_shelf_no"))
    home = (F.col("_shelf_no") - 1) * step + F.col("_place") - 1
    previous = F.pmod(home - 1, F.lit(len(firsts)))
    place = F.struct(home.alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(previous.alias("range"), F.lit(True).alias("guest"))
    is_first = F.element_at(shelf, F.col("_place")) == F.col(id_col)
    by_id = Window.partitionBy("_at.range").orderBy("_at.guest", F.col(id_col).asc_nulls_last(), *order)
    return (
        docs.withColumn("_shelf_no", shelf_no)
        .withColumn("_place", up_to(shelf))
        .withColumn("_at", F.explode(F.when(is_first, F.array(place, visit)).otherwise(F.array(place))))
        .drop("_shelf_no", "_place")
        .withColumn("next", F.lead(value).over(by_id))
        .where(~F.col("_at.guest"))
        .drop("_at")
    )


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited form has the last quarter of the text's code points replaced by
    as many, or all, from the start of the next text by ascending id.  Ids are
    integers; rows with equal ids follow each other by root, null ids come
    last.  Null texts count as empty.  Other columns are ignored; an empty table
    gives an empty result, and a lone text is followed by itself.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    prints = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text")).withColumn(
        "print", fingerprint(F.col("text"))
    )
    following = with_next(prints, "doc_id", [F.col("print.root")], F.struct("text", "print"))
    following = following.withColumn("next", F.coalesce("next", F.struct("text", "print")))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - moved).cast("int")),
        F.substring(F.col("next.text"), F.lit(1), moved),
    )
    return (
        following.withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            written(F.col("print")).alias("fingerprint"),
            written(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next.print")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return compare_edits(table(spark, tables_dir, "documents"))
