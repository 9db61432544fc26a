"""The workbook reader on a hand-built file: shared and inline strings, kinds and number text."""

import io
import zipfile

from tessera.session import job_dir, local_path
from tessera.sources.workbooks import double_text, scan_workbooks, workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def tiny_workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Roster" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="/xl/worksheets/s1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>name</t></si>'
                   '<si><r><t>Ann </t></r><r><t>Lee</t></r></si></sst>')
        z.writestr("xl/worksheets/s1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>x</t></is></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"><v>91</v></c><c r="C3" t="b"><v>0</v></c>'
                   '<c r="D3"><f>SUM(B3:B3)</f><v>91</v></c><c r="E3" t="e"><v>#N/A</v></c><c r="F3" s="1"/></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_cells_of_one_workbook():
    got = workbook_cells("b.xlsx", tiny_workbook())
    assert got == [("b.xlsx", "Roster", 1, 1, "string", "name"), ("b.xlsx", "Roster", 1, 28, "string", "x"),
                   ("b.xlsx", "Roster", 3, 1, "string", "Ann Lee"), ("b.xlsx", "Roster", 3, 2, "numeric", "91.0"),
                   ("b.xlsx", "Roster", 3, 3, "boolean", "false"), ("b.xlsx", "Roster", 3, 4, "formula", "SUM(B3:B3)"),
                   ("b.xlsx", "Roster", 3, 5, "error", "#N/A"), ("b.xlsx", "Roster", 3, 6, "blank", None)]


def test_double_text_follows_java_rendering():
    assert [double_text(x) for x in (91.0, -10.285098, 1e7, 1.5e-4, 0.0, 123456789.0)] == [
        "91.0", "-10.285098", "1.0E7", "1.5E-4", "0.0", "1.23456789E8"]


def test_scan_reads_files_in_parallel(spark):
    folder = job_dir(spark, "t-books")
    import os

    os.makedirs(local_path(folder), exist_ok=True)
    for i in range(3):
        with open(f"{local_path(folder)}/book{i}.xlsx", "wb") as f:
            f.write(tiny_workbook())
    df = scan_workbooks(spark, folder)
    assert df.count() == 24 and df.select("book").distinct().count() == 3
