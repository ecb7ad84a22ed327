"""Tokens, fingerprints, passages and licenses; all texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
import tiktoken

from mailyard.llm import byte_bpe, licenses, merkle, repeated_passages

TEXTS = [
    (1, "Hello world, it's 2024!\n\n  indented"),
    (2, None),
    (3, ""),
    (4, "žluťoučký 🐎🏽 ́ 日本語 " * 50),
    (4, "a" * 5000),
    (None, "   \t\r\n"),
]


def test_ids_equal_those_of_the_rank_file(documents, rank_path):
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(rank_path))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(documents(*TEXTS), rank_path)
    want = Counter((i, tuple(known.encode_ordinary(text or ""))) for i, text in TEXTS)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == want
    back = byte_bpe.decode(encoded, rank_path).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((i, text or "") for i, text in TEXTS)
    for r in encoded.collect():
        text = dict(TEXTS[:3] + TEXTS[5:]).get(r.doc_id) or ""
        if r.doc_id != 4 and text:
            pieces = [text[a:b] for a, b in zip(r.starts, [*r.starts[1:], len(text)])]
            assert "".join(pieces) == text
            tokens = [known.decode([i]) for i in r.ids]
            # A character split over tokens belongs to the last of them.
            assert all(piece == token for piece, token in zip(pieces, tokens) if "\ufffd" not in token)
    digests = {r.decoded_sha256 for r in byte_bpe.round_trip(documents(*TEXTS), rank_path).collect()}
    assert digests == {hashlib.sha256((text or "").encode()).hexdigest() for _, text in TEXTS}


def test_empty_tables_long_texts_and_forgotten_words(documents, rank_path, monkeypatch):
    assert byte_bpe.encode(documents(), rank_path).count() == 0
    assert byte_bpe.round_trip(documents(), rank_path).count() == 0
    tokens = byte_bpe.read_ranks(rank_path)
    known = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 50)
    encoder = byte_bpe.WordEncoder(byte_bpe.build_tokenizer(tokens))
    for text in ["word%d ½ é's " * 100 % tuple(range(100)), "long text … " * 100_000, "long text,\x85 \xa0 " * 100_000, ""]:
        ids, starts = encoder.encode([text, "a b"])
        assert ids.to_pylist() == [known.encode_ordinary(text), known.encode_ordinary("a b")]
        assert starts.to_pylist()[1] == [0, 1]


def test_characters_split_at_the_end_of_a_list(spark, rank_path):
    first = byte_bpe.read_ranks(rank_path).index("é".encode()[:1])
    rows = spark.createDataFrame([(1, [first]), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in byte_bpe.decode(rows, rank_path).collect()} == {1: "�", 2: ""}


def test_edited_texts_and_their_likeness(documents):
    lines = [" ".join(f"{n}word{i}" for i in range(60)) + ".\n" * (1 + n % 2) for n in range(12)]
    rows = [(n, text) for n, text in enumerate(lines)] + [(20, None), (21, "short"), (None, "last")]
    got = {r.doc_id: r for r in merkle.compare_edits(documents(*rows)).collect()}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        k = len(text) // 4
        edited = text[: len(text) - k] + following[:k]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(0.6 < got[i].near_edited < 0.9 > got[i].near_next for i in range(12))
    assert len({r.fingerprint for r in got.values()}) == len(rows)
    assert merkle.compare_edits(documents()).count() == 0


def test_edits_are_located(spark):
    rows = spark.createDataFrame([("a b\nc d\n\ne f\n", "a b\nc x\n\ne f\n")], "one string, other string")
    places = rows.select(merkle.edited_paragraphs(merkle.hash_tree("one"), merkle.hash_tree("other")).alias("p"))
    assert [tuple(p) for p in places.first().p] == [(0, 1)]


def without_repeats(rows, length):
    """Counts (doc_id, bytes removed, runs removed, rest) from a plain count of all strings."""
    texts = [(text or "").encode() for _, text in rows]
    starts = Counter(hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for (i, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if starts[hash(t[s : s + length])] > 1:
                gone[s : s + length] = b"\1" * length
        rest = bytes(b for b, out in zip(t, gone) if not out)
        want[i, sum(gone), len(gone.replace(b"\0", b" ").split()), rest] += 1
    return want


def removed(docs, length):
    got = repeated_passages.remove_repeats(docs, length=length).collect()
    return Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)


def test_passages_that_repeat_are_removed(documents):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(80))
    rows = [(1, "start " + passage + " end"), (2, passage + "é"), (3, "only here " * 3), (4, None), (5, "ab" * 150)]
    rows += [(5, "ab" * 150), (None, passage), (6, "")]
    want = without_repeats(rows, 200)
    assert removed(documents(*rows), 200) == want
    assert sum(n * times for (_, n, _, _), times in want.items()) > 1000
    assert removed(documents(), 200) == Counter()


@pytest.mark.parametrize("length", [20, 31])
def test_passages_of_edited_copies(documents, length):
    made = random.Random(length)
    letters = lambda n: "".join(made.choice("abcd") for _ in range(n))
    passages = [letters(made.randrange(10, 300)) for _ in range(12)]
    rows = []
    for i in range(300):
        text = list("".join(made.choice([letters(15), made.choice(passages)]) for _ in range(6)))
        for _ in range(made.randrange(8)):
            text[made.randrange(len(text))] = made.choice("abcdé")
        rows.append((i, "".join(text)))
    assert removed(documents(*rows), length) == without_repeats(rows, length)


def test_passages_of_a_very_long_text(documents):
    made = random.Random(5)
    text = "".join(made.choice("abcdefgh") for _ in range(repeated_passages.STRETCH + 5000))
    edge = repeated_passages.STRETCH
    rows = [(1, text), (2, "x" + text[edge - 700 : edge + 400] + "y"), (3, text[-250:])]
    assert removed(documents(*rows), 200) == without_repeats(rows, 200)


def test_licenses_are_told_apart(documents):
    rows = [
        (1, "Intro.\nThis work is licensed under the GNU General Public License, version 3."),
        (2, "LICENSED under cc by-nc 4.0; and released under the MIT License"),
        (3, "the license of this text is not known under any name"),
        (4, None),
        (5, "short"),
    ]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(*rows)).collect()}
    assert got == {(1, "GPL-3.0"), (2, "CC-BY-NC-4.0"), (2, "MIT")}
    own = licenses.find_licenses(documents(*rows), [("none", "license of this text is not known")]).collect()
    assert [(r.doc_id, r.at_word) for r in own] == [(3, 1)]


def test_related_licenses_keep_their_names(documents):
    gpl = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
    gpl += "the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    conditions = "and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    software = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    name = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    name += "products derived from this software without specific prior written permission. "
    both = "Licensed under the GNU General Public License, version {}. "
    texts = {
        "GPL-3.0": gpl.format("", ",", 3), "AGPL-3.0": gpl.format("Affero ", ",", 3),
        "LGPL-3.0": gpl.format("Lesser ", ",", 3), "LGPL-2.1": gpl.format("Lesser ", ";", "2.1"),
        "BSD-2-Clause": conditions + software, "BSD-3-Clause": conditions + name + software,
        "GPL-2.0 GPL-3.0": both.format(2) + "words " * 200_000 + both.format(3),
    }
    rows = [(i, text) for i, text in enumerate(texts.values())]
    got = licenses.find_licenses(documents(*rows, rows[0])).collect()
    want = Counter((i, name) for i, names in enumerate(texts) for name in names.split()) + Counter([(0, "GPL-3.0")])
    assert Counter((r.doc_id, r.license) for r in got) == want
    assert licenses.find_licenses(documents()).count() == 0
