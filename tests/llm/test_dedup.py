"""Exact and near copies against plain comparisons; all texts are made up for the tests."""

import random
from collections import defaultdict

import pytest

from mailyard.llm import exact_dedup, near_dedup
from mailyard.llm.frames import table

ODD = [
    (1, "Same text"),
    (2, "same TEXT"),
    (2, "same TEXT"),
    (3, None),
    (4, ""),
    (None, "same text"),
    (5, "É stays É"),
    (6, "é stays é"),
    (None, None),
]


def by_text(rows, fold):
    groups = defaultdict(list)
    for i, text in rows:
        groups[fold(text or "")].append(i)
    return groups


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_equal_texts_keep_one_row(documents, keep):
    got = exact_dedup.find_copies(documents(*ODD), keep=keep).collect()
    assert len(got) == len(ODD)
    groups = by_text(ODD, ascii_lower)
    assert sum(r.kept for r in got) == len(groups)
    best = max if keep == "largest" else min
    want = {best(i for i in ids if i is not None) for ids in groups.values()}
    assert {r.keep_id for r in got} == want
    assert sorted(r.group_size for r in got) == sorted(len(ids) for ids in groups.values() for _ in ids)


def test_dropping_copies_keeps_rows_whole(documents):
    docs = documents(*ODD)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6]
    assert {(r["_of"], r.times, r["_time"], r.row) for r in left.collect()} == {(7, 8, 9, 1)}


def test_runs_merge_over_several_rounds(spark):
    rows = spark.range(5000).selectExpr(
        "unhex(hex(id % 7)) digest", "1 n_bytes", "id run", "struct(true, id, id) best", "1L size"
    )
    got = exact_dedup.merge_runs(rows, "largest").collect()
    assert sorted(r.size for r in got) == sorted(len(range(k, 5000, 7)) for k in range(7))
    assert {r.best.id for r in got} == set(range(4993, 5000))


def test_empty_tables(documents):
    assert exact_dedup.find_copies(documents()).count() == 0
    assert exact_dedup.drop_copies(documents()).count() == 0
    assert near_dedup.find_near_copies(documents()).count() == 0


def test_near_copies_follow_edits_but_not_shared_words(documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    edited = base[:150] + ["new"] + base[152:]
    shuffled = rng.sample(base, len(base))
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(shuffled)), (4, "two words"), (5, "Two  words!")]
    rows += [(6, None), (7, ""), (7, ""), (None, "alone here")]
    got = near_dedup.find_near_copies(documents(*rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.class_id) for r in got} == {
        (1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (6, 6), (7, 6), (None, None),
    }
    assert near_dedup.drop_near_copies(documents(*rows)).count() == 5


def test_no_link_between_documents_is_lost(spark, data_dir):
    docs = table(spark, f"{data_dir}/sf0.01", "documents")
    classes = {r.doc_id: r.class_id for r in near_dedup.find_near_copies(docs).collect()}
    labels = {
        r.doc_id: near_dedup.labelled_shingles(near_dedup.normal_words(r.text or "")) for r in docs.collect()
    }
    holders = defaultdict(list)
    for i, found in labels.items():
        for label in found.tolist():
            holders[label].append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    linked = {p for p in pairs if near_dedup.aligned_share(labels[p[0]], labels[p[1]]) >= 0.8}
    assert linked
    assert all(classes[a] == classes[b] for a, b in linked)


def test_edited_copies_stay_with_their_original(documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(1000)]
    rows = [(0, " ".join(base))]
    for i in range(1, 401):
        copy = list(base)
        for at in rng.sample(range(1000), 18):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy)))
    labels = [near_dedup.labelled_shingles(near_dedup.normal_words(text)) for _, text in rows]
    linked = {i for i in range(401) if near_dedup.aligned_share(labels[0], labels[i]) >= 0.8}
    assert len(linked) > 390
    got = {r.doc_id: r.class_id for r in near_dedup.find_near_copies(documents(*rows)).collect()}
    assert {got[i] for i in linked} == {0}


def test_all_texts_of_different_classes_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3 * near_dedup.BINS)
    rows = [(b, f"{b}-{i}".encode(), f"{b}-{i if i > 12 else 0}".encode(), 1) for b in range(3) for i in range(20)]
    rows += [(9, b"x", b"x", 1), (9, b"y", b"x", 1)]
    placed = spark.createDataFrame(rows, "bucket long, text_key binary, root binary, length long")
    groups = defaultdict(list)
    for r in near_dedup.meetings(placed).collect():
        groups[r.bucket, r.one, r.other].append((bytes(r.text_key), bytes(r.root), r.side))
    met = [
        (a[0], b[0])
        for (_, one, other), found in groups.items()
        for a in found
        for b in found
        if a[0] < b[0] and a[1] != b[1] and (one == other or a[2] != b[2])
    ]
    want = {(a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] != b[2]}
    assert len(met) == len(set(met))
    assert set(met) == want


@pytest.mark.parametrize("size", [4, 40, 52, 400, 1000])
def test_texts_of_exactly_the_least_similarity_are_linked(size):
    words = [b"w%d" % i for i in range(size * 5 // 4 + 4)]
    longer = near_dedup.labelled_shingles(words)
    for shorter in (longer[:size], longer[-size:]):
        share = len(set(shorter.tolist()) & set(longer.tolist())) / len(set(shorter.tolist()) | set(longer.tolist()))
        assert share == 0.8
        assert near_dedup.aligned_share(shorter, longer) == share
        sides = near_dedup.np.zeros(2, bool)
        assert near_dedup.links_between([shorter, longer], near_dedup.np.arange(2), sides) == [(0, 1)]
