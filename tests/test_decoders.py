"""File decoders against independent readers over every attachment in the mailbox.

CSV goes through a hand-written RFC 4180 reader; ZIP through the
archive's own directory read with ``zipfile``; workbooks through a direct
read of the first sheet's XML.  All are the slow, obvious way and share no
code with the jobs.
"""

import io
import posixpath
import xml.etree.ElementTree as ET
import zipfile

import pytest

from mailyard.plans import mailbox


def rfc4180(text):
    """Records of a CSV text: quoted fields may hold commas, quotes and line breaks."""
    records, row, buf = [], [], []
    quoted = after_quote = False
    i, n = 0, len(text)

    def end_row():
        if row or buf:
            records.append(row + ["".join(buf)])

    while i < n:
        c = text[i]
        if quoted:
            if c == '"' and i + 1 < n and text[i + 1] == '"':
                buf.append('"')
                i += 2
                continue
            if c == '"':
                quoted, after_quote = False, True
            else:
                buf.append(c)
            i += 1
            continue
        if c == '"' and not buf and not after_quote:
            quoted = True
        elif c == ",":
            row.append("".join(buf))
            buf, after_quote = [], False
        elif c in "\r\n":
            end_row()
            row, buf, after_quote = [], [], False
            if c == "\r" and i + 1 < n and text[i + 1] == "\n":
                i += 1
        else:
            buf.append(c)
        i += 1
    end_row()
    return records


def csv_rows(payload):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return {}
    if text.startswith("\ufeff"):
        text = text[1:]
    records = rfc4180(text)
    if not records:
        return {}
    header, out = records[0], {}
    for no, values in enumerate(records[1:], start=1):
        rec = {}
        for i, name in enumerate(header):
            if name not in rec:
                v = values[i] if i < len(values) else None
                rec[name] = None if v == "" else v
        out[no] = rec
    return out


def attachments(spark, base, suffix):
    parts = mailbox.explode_parts(spark, base).where("disposition = 'attachment' AND payload IS NOT NULL")
    return [p for p in parts.collect() if p.file_name and p.file_name.lower().endswith(suffix)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_rfc4180_reader_itself():
    text = 'a,b,c\r\n1,"x, ""y""",\r\n\r\n2,"line\nbreak",z\n'
    assert rfc4180(text) == [["a", "b", "c"], ["1", 'x, "y"', ""], ["2", "line\nbreak", "z"]]


def test_decode_csv_against_rfc4180(spark, base):
    want = {}
    for p in attachments(spark, base, ".csv"):
        for no, rec in csv_rows(bytes(p.payload)).items():
            want[(p.message_id, p.part_no, no)] = rec
    got = {(r.message_id, r.part_no, r.row_no): dict(r.record) for r in mailbox.decode_csv(spark, base).collect()}
    assert want
    assert got.keys() == want.keys()
    for k, rec in want.items():
        assert got[k] == rec, k


def test_unzip_first_against_directory(spark, base):
    want = {}
    for p in attachments(spark, base, ".zip"):
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(p.payload))) as zf:
                info = zf.infolist()[0]
                want[(p.message_id, p.part_no)] = (info.filename, zf.read(info), None)
        except (zipfile.BadZipFile, IndexError, OSError, EOFError):
            want[(p.message_id, p.part_no)] = (None, None, "corrupt")
    got = {
        (r.message_id, r.part_no): (r.member, bytes(r.member_bytes) if r.member_bytes is not None else None, r.error)
        for r in mailbox.unzip_first(spark, base).collect()
    }
    assert want
    assert got == want


def column_number(ref):
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def xlsx_rows(payload):
    """Rows of a workbook's first sheet as {row number: {column number: text}}."""
    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    rel = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    try:
        zf = zipfile.ZipFile(io.BytesIO(payload))
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rid = book.find(f"{main}sheets/{main}sheet").get(f"{rel}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{main}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{main}t")))
        sheet = ET.fromstring(zf.read(path))
    except (zipfile.BadZipFile, KeyError, ET.ParseError, StopIteration, AttributeError):
        return None
    rows = {}
    for row in sheet.iter(f"{main}row"):
        cells = {}
        for c in row.iter(f"{main}c"):
            kind, v = c.get("t"), c.find(f"{main}v")
            if kind == "s":
                text = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{main}t"))
            else:
                text = v.text if v is not None else None
            cells[column_number(c.get("r"))] = text
        rows[int(row.get("r"))] = cells
    return rows


def test_decode_excel_against_sheet_xml(spark, base):
    want = {}
    for p in attachments(spark, base, ".xlsx"):
        rows = xlsx_rows(bytes(p.payload))
        if not rows or 1 not in rows:
            continue
        header = rows[1]
        for no, cells in rows.items():
            if no == 1:
                continue
            rec = {}
            for col, name in sorted(header.items()):
                if name not in rec:
                    v = cells.get(col)
                    rec[name] = None if v == "" else v
            want[(p.message_id, p.part_no, no - 1)] = rec
    got = {(r.message_id, r.part_no, r.row_no): dict(r.record) for r in mailbox.decode_excel(spark, base).collect()}
    assert want
    assert got.keys() == want.keys()
    for k, rec in want.items():
        assert got[k] == rec, k
