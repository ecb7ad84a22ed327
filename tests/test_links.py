"""Link extraction and file naming against plain Python over every selected part."""

import hashlib

import pyarrow.parquet as pq
import pytest

from mailyard.plans import mailbox

LINK_TYPES = ("url_csv", "url_excel", "url_zip")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def feeds(base):
    return {f["feed_id"]: f for f in pq.read_table(f"{base}/report_feeds.parquet").to_pylist()}


def bodies(spark, base):
    return {(r.message_id, r.part_no): r.body for r in mailbox.explode_parts(spark, base).collect()}


def html_url(body, pattern):
    for token in (body or "").split():
        if ("http:" in token or "https:" in token) and pattern in token:
            pieces = token.split('"')
            return pieces[1] if len(pieces) > 1 else None
    return None


def export_link(body):
    text = (body or "").replace("=\r\n", "").replace("<br>", "")
    return next((t for t in text.split(" ") if "file" in t), None)


def test_html_link_brute_force(spark, base):
    fs, texts = feeds(base), bodies(spark, base)
    want = {}
    for r in mailbox.select_parts(spark, base).collect():
        f = fs[r.feed_id]
        if r.content_type == "text/html" and f["file_type"] in LINK_TYPES:
            want[(r.feed_id, r.message_id, r.part_no)] = html_url(
                texts[(r.message_id, r.part_no)], (f["file_pattern"] or "").strip()
            )
    got = {(r.feed_id, r.message_id, r.part_no): r.url for r in mailbox.html_link(spark, base).collect()}
    assert want
    assert got == want


def test_bundle_link_brute_force(spark, base):
    fs, texts = feeds(base), bodies(spark, base)
    want = {
        (r.feed_id, r.message_id, r.part_no): export_link(texts[(r.message_id, r.part_no)])
        for r in mailbox.select_parts(spark, base).collect()
        if fs[r.feed_id]["file_type"] == "url_zip_files"
    }
    got = {(r.feed_id, r.message_id, r.part_no): r.link for r in mailbox.bundle_link(spark, base).collect()}
    assert want
    assert got == want


def test_file_keys_are_sha256(spark, base):
    rows = mailbox.file_identity(spark, base).collect()
    assert rows
    for r in rows:
        if r.file_name is None:
            assert r.file_key is None
        else:
            assert r.file_key == hashlib.sha256(r.file_name.encode("utf-8")).hexdigest()
        if r.kind in ("text_link", "bundle") and r.file_name is not None:
            assert "?" not in r.file_name and "/" not in r.file_name
