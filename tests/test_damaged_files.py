"""Damaged and extreme report files: one bad file never stops or spoils the others.

All file contents here are made up for the tests, some deliberately corrupted.
"""

import io
import zipfile

import pytest

from mailyard.functions.headers import clean_headers
from mailyard.operators.reports import dedupe_names
from mailyard.sources.decode import decode_files, unzip_members


def archive(name: str, body: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, body)
    return out.getvalue()


def damaged(data: bytes) -> bytes:
    """The archive with its compressed stream overwritten and its directory intact."""
    start = 30 + int.from_bytes(data[26:28], "little")
    return data[:start] + b"\xff" * 20 + data[start + 20 :]


def workbook(row: int, shared: int) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{package}"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Name</t></si></sst>')
        z.writestr(
            "xl/worksheets/a.xml",
            f'<worksheet xmlns="{main}"><sheetData><row r="{row}"><c r="A{row}" t="s"><v>{shared}</v></c></row>'
            f'<row r="{row + 2}"><c r="A{row + 2}"><v>7</v></c></row></sheetData></worksheet>',
        )
    return out.getvalue()


FILES = [
    ("long cell", "csv", b"a,b\n1," + b"x" * 1_000_000 + b"\n"),
    ("good zip", "zip", archive("r.csv", b"a\n1\n2\n")),
    ("bad zip", "zip", damaged(archive("r.csv", b"a\n1\n2\n" * 500))),
    ("bad workbook", "excel", workbook(1, 9)),
    ("no header", "excel", workbook(3, 0)),
    ("workbook", "excel", workbook(1, 0)),
    ("nothing", "csv", None),
]


def test_bad_files_become_error_rows(spark):
    files = spark.createDataFrame(FILES, "name string, kind string, content binary")
    rows = decode_files(files, "kind", "content").collect()
    failed = {r.name for r in rows if r.error}
    assert failed == {"bad zip", "bad workbook", "no header", "nothing"}
    data = {(r.name, r.row_no): r.record for r in rows if r.row_no}
    assert len(data[("long cell", 1)]["b"]) == 1_000_000
    assert set(data) == {("long cell", 1), ("good zip", 1), ("good zip", 2), ("workbook", 2)}
    assert data[("workbook", 2)] == {"Name": "7"}


def test_damaged_archives_are_corrupt(spark):
    files = spark.createDataFrame([r for r in FILES if r[1] == "zip"], "name string, kind string, content binary")
    got = {(r.name, r.member_no, r.error) for r in unzip_members(files, "content").collect()}
    assert got == {("good zip", 1, None), ("bad zip", 0, "corrupt")}


@pytest.mark.parametrize(
    "names, want",
    [
        (["A", "a", "a 2"], ["A", "a_2", "a_2_2"]),
        (["x", "x", "x"], ["x", "x_2", "x_3"]),
        (["a 2", "a", "a"], ["a_2", "a", "a_3"]),
    ],
)
def test_names_never_collide(names, want):
    assert dedupe_names([n.replace(" ", "_") for n in names]) == want


def test_cleaned_headers_never_collide(spark):
    raw = ["A", " a\t", "a two", "a_two", "", "A"]
    got = spark.createDataFrame([(raw,)], "c array<string>").select(clean_headers("c").alias("c")).first().c
    assert got == ["A", "a_2", "a_two", "a_two_2", "col_5", "A_3"]
