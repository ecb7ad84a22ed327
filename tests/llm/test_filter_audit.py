"""The filter audit against a plain run of every order; all texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from mailyard.llm import filter_audit
from mailyard.llm.frames import table

LABELS = "doc_id long, quality int, toxic int, part string"


def plain_failures(rows):
    """Failed filters of each (id, text) row, worked out in plain Python."""
    first = {}
    for i, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": i is not None and i > first.get(text, i),
            }.items()
            if failed
        }


def plain_audit(rows, labels):
    """``rows`` are (id, text, part); ``labels`` maps ids to (quality, toxic)."""
    failures = list(plain_failures([r[:2] for r in rows]))
    found, shares = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        members = [(r[0], failed) for r, failed in zip(rows, failures) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                all_failing = sum(name in failed for _, failed in members)
                shares[part, name] += len(gone)
                found[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    all_failing - len(gone),
                    sum(failed == {name} for _, failed in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone),
                )
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def results(found):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}


def test_every_order_equals_a_plain_run(documents, spark):
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(1, long, "a"), (2, long, "a"), (2, long, "a"), (3, long + " #", None), (4, "Short TEXT", "")]
    rows += [(5, None, "a"), (6, "", "b"), (None, long, "b"), (None, None, None), (7, "word " * 300, "b")]
    rows += [(8, long * 2000 + " $", "b"), (9, "ü" * 300 + " É", "a")]
    marks = [(1, 1, 0, "x"), (2, None, 1, "x"), (2, 1, None, "x"), (4, 0, 1, "x"), (99, 1, 1, "x")]
    labels = spark.createDataFrame(marks, LABELS)
    got = results(filter_audit.audit(documents(*rows), labels, filter_audit.text_checks()))
    assert got == plain_audit(rows, {1: (1, 0), 2: (1, 1), 4: (0, 1)})


def test_documents_of_a_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [(r.doc_id, r.text, r.source) for r in table(spark, folder, "documents").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in table(spark, folder, "labels").collect()}
    got = results(filter_audit.document_filter_audit(spark, folder))
    assert got == plain_audit(rows, labels)


@pytest.mark.parametrize("n", range(1, 7))
def test_neighbour_swaps_visit_every_order_once(n):
    order = list(range(n))
    seen = {tuple(order)}
    for at in filter_audit.neighbour_swaps(n):
        order[at : at + 2] = order[at + 1], order[at]
        seen.add(tuple(order))
    assert len(seen) == len(list(permutations(range(n)))) == 1 + len(list(filter_audit.neighbour_swaps(n)))


def test_no_rows_and_clashing_filter_names(documents, spark):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit(documents(), labels, filter_audit.text_checks()).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit(documents(), labels, {"E": F.lit(True)})
