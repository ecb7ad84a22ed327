"""Source mixing against a plain water-filling loop; all rows are made up for the tests."""

from collections import defaultdict

from mailyard.llm import mixing


def targets(sizes, weights, share, most):
    budget = share * sum(sizes.values())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        open_ = [s for s in sizes if s not in full]
        level = (budget - sum(full.values())) / max(1e-9, sum(weight[s] for s in open_))
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}


def test_sources_meet_their_targets(documents):
    rows = [(i, "w " * (i % 9), ["b", "a", None, "ä", "a"][i % 5]) for i in range(200)]
    rows += [(1, None, "a"), (None, "x y", "b"), (3, "w " * 3, "ä"), (3, "w " * 3, "ä")]
    got = mixing.mix(documents(*rows)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = targets(sizes, mixing.WEIGHTS, mixing.SHARE, mixing.MOST_EPOCHS)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = mixing.mix(documents(*reversed(rows))).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_repeated_documents_keep_their_columns(documents):
    docs = documents(*[(i, "one two three", "s") for i in range(40)])
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert [tuple(r)[1:] for r in mixed.collect()] == 60 * [tuple(docs.first())[1:]]


def test_tables_without_rows_or_words(documents):
    assert mixing.mix(documents()).count() == 0
    assert [r.taken for r in mixing.mix(documents((1, " \t", "a"))).collect()] == [0]
