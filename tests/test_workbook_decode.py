"""Decoding .xlsx packages: strings, numbers, dates in both date systems, gaps between rows."""

import datetime as dt
import io
import zipfile

from ridelake.sources.workbook import decode_workbook, read_workbook_files, scan_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _xlsx(sheet_xml: dict, date1904: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheet_xml))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>{sheets}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="/xl/worksheets/s{i + 1}.xml" Type="ws"/>' for i in range(len(sheet_xml))
        )
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PKG}>{rels}</Relationships>")
        z.writestr(
            "xl/sharedStrings.xml",
            f"<sst {NS}><si><t>Date</t></si><si><r><t>Board</t></r><r><t>ings</t></r></si></sst>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="&quot;Day&quot; 0"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        )
        for i, body in enumerate(sheet_xml.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_decode_cells_and_row_gaps():
    week = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" s="1"><v>45292</v></c><c r="B3" t="inlineStr"><is><t>Gancy</t></is></c>'
        '<c r="C3"><v>12.5</v></c><c r="D3" s="3"><v>7</v></c><c r="E3" t="str"><f>1+1</f><v>two</v></c><c r="F3"/></row>'
    )
    rows = list(decode_workbook(_xlsx({"Week 1": week, "Notes": '<row r="1"><c r="B1" s="2"><v>45293.5</v></c></row>'})))
    assert rows[0] == (0, "Week 1", 0, [("Date", None, None), None, ("Boardings", None, None)])
    assert rows[1] == (0, "Week 1", 1, [])
    assert rows[2] == (
        0,
        "Week 1",
        2,
        [
            (None, None, dt.datetime(2024, 1, 1)),
            ("Gancy", None, None),
            (None, 12.5, None),
            (None, 7.0, None),
            ("two", None, None),
            None,
        ],
    )
    assert rows[3] == (1, "Notes", 0, [None, (None, None, dt.datetime(2024, 1, 2, 12))])


def test_decode_1904_dates():
    rows = list(decode_workbook(_xlsx({"S": '<row r="1"><c r="A1" s="1"><v>0</v></c></row>'}, date1904=True)))
    assert rows == [(0, "S", 0, [(None, None, dt.datetime(1904, 1, 1))])]


def test_scan_reads_files_in_parallel_and_skips_lock_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/inbox/connector")
    with open(f"{scratch}/inbox/connector/HC1 01.2024.xlsx", "wb") as fh:
        fh.write(_xlsx({"Week 1": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'}))
    with open(f"{scratch}/inbox/connector/~$HC1 01.2024.xlsx", "wb") as fh:
        fh.write(b"owner")
    rows = scan_workbooks(read_workbook_files(spark, f"{scratch}/inbox")).collect()
    assert [(r.sheet_name, r.row_idx, r.cells[0].text) for r in rows] == [("Week 1", 0, "Date")]
    assert rows[0].source_file.endswith("inbox/connector/HC1 01.2024.xlsx")
