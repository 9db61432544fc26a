"""Bulk ingestion of spreadsheet workbook files (``.xlsx``) into one table of cells.

Spark lists and distributes the files (``binaryFile``); each task opens its
workbooks with the standard library's ``zipfile`` and XML parser inside
``mapInPandas`` and emits ``(book, sheet, row_no, col_no, kind, text)`` rows:
text as shown in the cell table convention (numbers as doubles such as
``91.0``, lower-case booleans, formula source, error codes, null for blanks).
The typed view of those cells is :func:`tessera.sources.sheets.typed_cells`.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "book string, sheet string, row_no int, col_no int, kind string, text string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def double_text(x: float) -> str:
    """A double as Java prints it: plain between 1e-3 and 1e7, else ``d.dddE±n``."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        text = repr(float(x))
        return text if "e" not in text else format(x, "f")
    sign, digits, exp = Decimal(repr(float(x))).normalize().as_tuple()
    text = "".join(map(str, digits))
    mantissa = f"{text[0]}.{text[1:] or '0'}"
    return f"{'-' if sign else ''}{mantissa}E{len(digits) - 1 + exp}"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(book: str, content: bytes) -> list[tuple]:
    """Every cell of every sheet of one ``.xlsx`` workbook."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)}
        for sheet in ET.fromstring(z.read("xl/workbook.xml")).find("m:sheets", _NS):
            target = rels[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            data = ET.fromstring(z.read(target)).find("m:sheetData", _NS)
            for row in data.findall("m:row", _NS):
                for c in row.findall("m:c", _NS):
                    letters, number = _REF.fullmatch(c.get("r")).groups()
                    out.append((book, sheet.get("name"), int(number), _column_number(letters), *_cell(c, shared)))
    return out


def _cell(c, shared: list[str]) -> tuple[str, str | None]:
    kind = c.get("t", "n")
    f = c.find("m:f", _NS)
    v = c.find("m:v", _NS)
    if f is not None:
        return "formula", f.text or ""
    if kind == "inlineStr":
        return "string", _text_of(c.find("m:is", _NS))
    if v is None:
        return "blank", None
    if kind == "s":
        return "string", shared[int(v.text)]
    if kind == "str":
        return "string", v.text or ""
    if kind == "b":
        return "boolean", "true" if v.text == "1" else "false"
    if kind == "e":
        return "error", v.text
    return "numeric", double_text(float(v.text))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield pd.DataFrame(workbook_cells(path, content),
                               columns=["book", "sheet", "row_no", "col_no", "kind", "text"])


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """All cells of all workbook files under ``path`` matching ``glob``, one row per cell."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_parse, CELL_SCHEMA)
