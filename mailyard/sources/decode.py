"""Decoders for report files carried in a binary column.

Report files arrive as bytes (attachments, fetched links, archive
members), each with its own header, so they cannot go through one
``spark.read.csv`` with a shared schema.  ``decode_files`` is one
``mapInArrow`` pass that turns each file into a status row (``row_no`` 0,
with the header in file order and an error, if any) followed by one row
per data record, keyed by the file's own header names in a
``MAP<STRING,STRING>``.  Keys of the input rows pass through unchanged, so
the pass is a pure per-row transformation: it needs no shuffle and runs
wherever the bytes already are.

Formats:

* ``csv``: UTF-8 (a leading byte-order mark dropped), LF or CRLF line
  ends, RFC 4180 quoting; cells are text exactly as written, empty is NULL.
* ``excel``: the first worksheet of an ``.xlsx`` workbook in the
  workbook's sheet order, read with ``zipfile`` and ``xml.etree``; row 1 is
  the header; shared and inline strings as written; numbers as stored.
* ``zip``: the archive's first member, in directory order, read as CSV.
* ``sniff``: CSV when the bytes are valid UTF-8, else a workbook when they
  are one, else skipped.
* ``sniff_zip``: a workbook when the bytes start with the ZIP signature,
  else CSV.

``unzip_members`` lists every member of every archive, one row each.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

ZIP_MAGIC = b"PK\x03\x04"

# Rows per output Arrow batch; a large file leaves the worker in batches
# of this size.
OUTPUT_BATCH_ROWS = 4096

# Bytes of archive members after which an Arrow batch of them leaves the worker.
OUTPUT_BATCH_BYTES = 4 * 1024 * 1024


# Largest cell of a CSV file: the most that the parser's counter can hold.
LONGEST_CELL = 2**31 - 1


class DecodeError(Exception):
    pass


# ------------------------------------------------------------------ CSV


def csv_records(data: bytes):
    """Header and record iterator of a CSV file."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise DecodeError(f"not UTF-8: {exc.reason}") from None
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(LONGEST_CELL)
    reader = csv.reader(io.StringIO(text, newline=""), strict=False)
    try:
        header = next(reader)
    except StopIteration:
        raise DecodeError("empty file") from None
    except csv.Error as exc:
        raise DecodeError(f"csv: {exc}") from None

    def rows():
        for fields in reader:
            if not fields:
                continue
            yield fields

    return header, rows()


# ---------------------------------------------------------------- XLSX

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    # Text of a string item: all <t> runs, phonetic runs excluded.
    parts = []
    for el in node.iter():
        tag = el.tag.rsplit("}", 1)[-1]
        if tag == "rPh":
            continue
        if tag == "t" and el.text:
            parts.append(el.text)
    return "".join(parts)


def first_sheet_path(zf: zipfile.ZipFile) -> str:
    import xml.etree.ElementTree as ET

    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise DecodeError("workbook has no sheets")
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target[1:]
            return "xl/" + target if not target.startswith("xl/") else target
    raise DecodeError("first sheet not found")


def xlsx_records(data: bytes):
    """Header and (row number, values by column) iterator of the first worksheet."""
    import xml.etree.ElementTree as ET

    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(first_sheet_path(zf)))
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, ValueError) as exc:
        raise DecodeError(f"workbook: {type(exc).__name__}: {exc}") from None

    # Children are told apart by their whole tag: a path search per cell takes most of the time.
    cell_tag, value_tag, inline_tag = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is"))
    rows: list[tuple[int, dict[int, str]]] = []
    for r in sheet.iterfind("m:sheetData/m:row", _NS):
        values: dict[int, str] = {}
        rnum = int(r.get("r")) if r.get("r") else (rows[-1][0] + 1 if rows else 1)
        next_col = 0
        for c in r:
            if c.tag != cell_tag:
                continue
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _col_index(m.group(1)) if m else next_col
            next_col = col + 1
            t = c.get("t")
            v = next((x for x in c if x.tag == value_tag), None)
            if t == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif t == "inlineStr":
                is_ = next((x for x in c if x.tag == inline_tag), None)
                value = _text_of(is_) if is_ is not None else None
            else:
                value = v.text if v is not None else None
            if value is not None:
                values[col] = value
        rows.append((rnum, values))
    if not rows:
        raise DecodeError("empty sheet")
    first_num, first = rows[0]
    if first_num != 1:
        raise DecodeError("no header in row 1")
    width = max(first) + 1 if first else 0
    header = [first.get(i, "") for i in range(width)]

    def records():
        for rnum, values in rows[1:]:
            yield rnum - 1, [values.get(i) for i in range(width)]

    return header, records()


def is_workbook(data: bytes) -> bool:
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        return "xl/workbook.xml" in zf.namelist()
    except Exception:
        return False


# ---------------------------------------------------------------- ZIP


def first_member(data: bytes) -> tuple[str, bytes]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        infos = zf.infolist()
        if not infos:
            raise DecodeError("corrupt")
        return infos[0].filename, zf.read(infos[0])
    except Exception:
        # Damaged archives fail in many ways, from the directory to the compressed stream.
        raise DecodeError("corrupt") from None


# ------------------------------------------------------------ dispatch


def decode_one(kind: str, data: bytes | None):
    """``(kind used, header, records)`` of one file; records yield ``(row_no, values)``.

    Raises ``DecodeError`` when the file cannot be read as ``kind``.
    """
    if data is None:
        raise DecodeError("no content")
    if kind == "zip":
        _, data = first_member(data)
        kind = "csv"
    if kind == "sniff_zip":
        kind = "excel" if data.startswith(ZIP_MAGIC) else "csv"
    if kind == "sniff":
        try:
            data.decode("utf-8")
            kind = "csv"
        except UnicodeDecodeError:
            if not is_workbook(data):
                return "skipped", None, iter(())
            kind = "excel"
    if kind == "csv":
        header, rows = csv_records(data)
        return "csv", header, ((i, r) for i, r in enumerate(rows, start=1))
    if kind == "excel":
        header, rows = xlsx_records(data)
        return "excel", header, rows
    raise DecodeError(f"unknown kind {kind}")


DECODED_FIELDS = [
    StructField("row_no", LongType()),
    StructField("record", MapType(StringType(), StringType())),
    StructField("columns", ArrayType(StringType())),
    StructField("decoded_as", StringType()),
    StructField("error", StringType()),
]


class DecodedRows:
    """Rows on their way out, by column: a status or a record each, with the input row it comes from."""

    def __init__(self, types: list[pa.DataType]):
        self.types = types
        self.clear()

    def clear(self) -> None:
        self.source, self.row_no, self.columns, self.used, self.error = [], [], [], [], []
        self.starts, self.names, self.cells = [], [], []

    def __len__(self) -> int:
        return len(self.source)

    def add_status(self, source: int, header: list[str] | None, used: str | None, error: str | None) -> None:
        self.source.append(source)
        self.row_no.append(0)
        self.columns.append(header)
        self.used.append(used)
        self.error.append(error)
        self.starts.append(None)  # a null offset makes the record null

    def add_records(self, source: int, first: dict[str, int], records: list[tuple[int, list]], used: str) -> None:
        """``first`` has the first column of each header name; empty cells become null."""
        n, width, at = len(records), len(first), len(self.cells)
        self.source += [source] * n
        self.row_no += [row_no for row_no, _ in records]
        self.columns += [None] * n
        self.used += [used] * n
        self.error += [None] * n
        self.starts += [at + i * width for i in range(n)]
        self.names += [*first] * n
        self.cells += [(values[c] or None) if c < len(values) else None for _, values in records for c in first.values()]

    def take(self, keys: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        """These rows after the keys of their files, as one Arrow batch; none stay."""
        offsets = pa.array([*self.starts, len(self.cells)], pa.int32())
        names, cells = pa.array(self.names, self.types[1].key_type), pa.array(self.cells, self.types[1].item_type)
        key_values = keys.take(pa.array(self.source, pa.int64())).columns
        columns = [c.cast(schema.field(i).type) for i, c in enumerate(key_values)] + [
            pa.array(self.row_no, self.types[0]),
            pa.MapArray.from_arrays(offsets, names, cells, type=self.types[1]),
            pa.array(self.columns, self.types[2]),
            pa.array(self.used, self.types[3]),
            pa.array(self.error, self.types[4]),
        ]
        self.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)


def decode_files(files: DataFrame, kind_col: str, bytes_col: str) -> DataFrame:
    """Decode each file row into a status row and its record rows.

    ``kind_col`` names the decoder per row (``csv``, ``excel``, ``zip``,
    ``sniff``, ``sniff_zip``); other input columns are kept on every output
    row.  ``error`` is set on the status row of a file that fails, and no
    record rows follow it.
    """
    keys = [f for f in files.schema.fields if f.name not in (kind_col, bytes_col)]
    out_schema = StructType(keys + DECODED_FIELDS)
    key_names = [f.name for f in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(out_schema)
        out = DecodedRows(schema.types[len(key_names):])
        for batch in batches:
            keys = batch.select(key_names)
            # Files leave the Arrow batch one by one, so a worker holds one of them in Python.
            for i in range(batch.num_rows):
                try:
                    used, header, records = decode_one(batch.column(kind_col)[i].as_py(), batch.column(bytes_col)[i].as_py())
                    # A file is decoded whole before any of its rows leave, so a
                    # failure part-way never emits a partial file.
                    records = list(records)
                except Exception as exc:
                    # Whatever is wrong with one file, the others still load.
                    known = isinstance(exc, (DecodeError, csv.Error))
                    error = str(exc) if known else f"{type(exc).__name__}: {exc}"
                    out.add_status(i, None, None, error or "decode")
                    continue
                out.add_status(i, header, used, None)
                first: dict[str, int] = {}
                for c, name in enumerate(header or ()):
                    first.setdefault(name, c)
                for start in range(0, len(records), OUTPUT_BATCH_ROWS):
                    out.add_records(i, first, records[start : start + OUTPUT_BATCH_ROWS], used)
                    if len(out) >= OUTPUT_BATCH_ROWS:
                        yield out.take(keys, schema)
            if len(out):
                yield out.take(keys, schema)
            del batch, keys

    return files.mapInArrow(run, out_schema)


MEMBER_FIELDS = [
    StructField("member_no", IntegerType()),
    StructField("member", StringType()),
    StructField("member_bytes", BinaryType()),
    StructField("error", StringType()),
]


def unzip_members(archives: DataFrame, bytes_col: str, first_only: bool = False) -> DataFrame:
    """One row per archive member in directory order, ``member_no`` from 1.

    Folder entries are kept (empty bytes).  An archive that cannot be read
    gives one row with ``member_no`` 0 and ``error`` ``corrupt``.  With
    ``first_only`` only the first member is listed.
    """
    keys = [f for f in archives.schema.fields if f.name != bytes_col]
    out_schema = StructType(keys + MEMBER_FIELDS)
    key_names = [f.name for f in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(out_schema)
        for batch in batches:
            out: list[dict] = []
            size = 0
            for i in range(batch.num_rows):
                base = {k: batch.column(k)[i].as_py() for k in key_names}
                try:
                    zf = zipfile.ZipFile(io.BytesIO(batch.column(bytes_col)[i].as_py()))
                    infos = zf.infolist()
                    if not infos:
                        raise zipfile.BadZipFile("no members")
                    if first_only:
                        infos = infos[:1]
                    rows = []
                    for no, info in enumerate(infos, start=1):
                        body = b"" if info.is_dir() else zf.read(info)
                        rows.append({**base, "member_no": no, "member": info.filename, "member_bytes": body, "error": None})
                    out.extend(rows)
                    size += sum(len(r["member_bytes"]) for r in rows)
                except Exception:
                    out.append({**base, "member_no": 0, "member": None, "member_bytes": None, "error": "corrupt"})
                if len(out) >= 64 or size >= OUTPUT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
            del batch

    return archives.mapInArrow(run, out_schema)
