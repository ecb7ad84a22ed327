"""Web archives and page texts; all pages are made up for the tests."""

import base64
import hashlib
import time

import pytest

from mailyard.llm import page_text, warc

PAGES = [
    (1, "http://a.example/x y", "<p>one</p>\r\n\r\nWARC/1.1\r\n"),
    (2, None, None),
    (3, "http://b.example/", "<p>one</p>\r\n\r\nWARC/1.1\r\n"),
    (4, "http://c.example/", ""),
    (5, "http://d.example/", "é" * 1000),
    (5, "http://d.example/", "é" * 1000),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")


def test_archives_round_trip(spark, pages, scratch_dir):
    warc.write_archives(pages, f"{scratch_dir}/archives")
    records = warc.read_archives(spark, f"{scratch_dir}/archives")
    assert records.count() == 3 * len(PAGES)
    captures = warc.assemble(records).collect()
    assert len(captures) == len(PAGES)
    payloads = {}
    for c in captures:
        assert c.request.type == "request" and c.metadata.type == "metadata"
        if c.response.type == "response":
            payloads[c.response.payload_digest] = bytes(c.response.payload)
    assert len(payloads) == 3
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert payloads[digest] == data
        same = [c for c in captures if c.metadata.notes["page-id"] == str(page_id)]
        assert {(c.response.payload_digest, c.response.payload_bytes) for c in same} == {(digest, len(data))}
    revisits = {(c.metadata.notes["page-id"], c.metadata.notes["refers-to-page"]) for c in captures if c.response.type == "revisit"}
    assert revisits == {("3", "1"), ("4", "2"), ("5", "5")}


def test_small_payloads_need_not_be_revisits(spark, pages, scratch_dir):
    warc.write_archives(pages, f"{scratch_dir}/archives", least_bytes=100)
    kinds = [r.type for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()]
    assert kinds.count("revisit") == 1 and kinds.count("response") == 5


LAYOUT = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="site-header"><a href=/>Home</a></header><nav><ul><li><a>Menu</a><li><a>More</a></ul></nav>
<main><h1>A  title</h1><script>var a="</p>";</script><p>First &amp; <b>bo</b>ld<br>line<p>Second &eacute;
<div class="ad">Buy this now</div><section id="comments"><p>I disagree, says a reader</p></section></main>
<aside>Other stories</aside><form><label>Mail</label></form><footer>&copy; nobody</footer>"""


def test_article_is_told_from_what_surrounds_it(spark):
    rows = [(1, "u", LAYOUT), (2, None, None), (3, "v", ""), (3, "v", "<nav>only a menu</nav>")]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text, r.n_chars) for r in got)
    want = "A title\n\nFirst & bold line\n\nSecond é"
    assert texts == [(1, want, len(want)), (2, "", 0), (3, "", 0), (3, "", 0)]


def test_labels_hold_on_unseen_layouts():
    import numpy as np

    rng, places = np.random.default_rng(1234), {}
    right = total = 0
    for _ in range(300):
        blocks, labels = page_text.draw_page(rng)
        if blocks:
            x, lengths = page_text.padded([page_text.vectors(blocks, places)])
            chances = page_text.label(x, lengths, page_text.trained())[0][0]
            right += sum((chances >= 0.5) == np.array(labels, bool))
            total += len(labels)
    assert right / total > 0.98


def test_quotes_hold_values_only_after_an_equals_sign():
    html = """<p data-x=it's>Hello there</p><p>Second one isn't here</p><p title='a > b' "odd>third</p><p class = "x>y">4</p>"""
    assert [text for _, text, _ in page_text.read_blocks(html)] == ["Hello there", "Second one isn't here", "third", "4"]


@pytest.mark.parametrize("piece", ["<a ", "<p x=", "<!", "<script ", "<p>it's <", '<a b="', "<a b='\"", "</"])
def test_broken_pages_are_read_once(piece):
    started = time.monotonic()
    page_text.read_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 30


def test_long_pages_are_labelled_like_short_ones(spark):
    import numpy as np

    rng, places = np.random.default_rng(7), {}
    blocks = [block for _ in range(400) for block in page_text.draw_page(rng)[0]]
    assert len(blocks) > page_text.LONG_PAGE
    x, lengths = page_text.padded([page_text.vectors(blocks, places)])
    weights = page_text.trained()
    assert np.allclose(page_text.label_long(blocks, weights, places), page_text.label(x, lengths, weights)[0][0], atol=1e-4)
    html = "<article>" + "".join(f"<p>paragraph number {i} of many</p>" for i in range(5000)) + "</article>"
    rows = spark.createDataFrame([(1, "u", html, "x")], "page_id long, url string, html string, text string")
    assert page_text.extract(rows).first().text.count("\n\n") == 4999
    assert page_text.extract(rows.limit(0)).count() == 0
