"""Workbooks read on the executors give the cell table the population load expects."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

from landflow.sources import stage_population
from landflow.sources.workbooks import population_sheet_from_workbooks, scan_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if value.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[7:])}</t></is></c>'
    if value not in shared:
        shared.append(value)
    return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'


def write_workbook(path, sheet_name, rows):
    shared, xml_rows = [], []
    for r, values in rows:
        cells = "".join(_cell(f"{chr(65 + i)}{r}", v, shared) for i, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    strings = f'<sst {NS}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    workbook = (f'<workbook {NS} {RNS}><sheets><sheet name="Other" sheetId="2" r:id="rId2"/>'
                f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    other = f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", strings)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", other)


def test_population_workbooks_round_trip(spark, scratch):
    # Invented estimates for the test.
    first = [
        (1, ["Estimated resident population"]),
        (2, ["Sigla", "Código UF", "Código município", "Município", "População", "Observação"]),
        (3, ["CN", 41, "00001", "Nova Vila", 487213]),
        (4, ["CN", "inline:41.0", "00002", "Pono Tépova", 58340.0, "revised"]),
        (6, ["(1) Boundary under review."]),
    ]
    second = [(1, ["Title"]), (3, ["VD", 12, "00001", "Lono", "52244"]), (5, [None, None, None, "Gap", None])]
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    write_workbook(os.path.join(folder, "part_a.xlsx"), "Municípios", first)
    write_workbook(os.path.join(folder, "part_b.xlsx"), "Municípios", second)

    cells = scan_workbooks(spark, os.path.join(folder, "*.xlsx"), "Municípios")
    assert cells.count() == 8
    sheet = population_sheet_from_workbooks(spark, os.path.join(folder, "*.xlsx"), "Municípios")
    staged = {(r.state, r.geocode, r.municipality, r.population) for r in stage_population(sheet).collect()}
    assert staged == {("CN", 4100001, "Nova Vila", 487213), ("CN", 4100002, "Pono Tépova", 58340),
                      ("VD", 1200001, "Lono", 52244)}
    row_ids = [r.row_id for r in sheet.collect()]
    assert len(set(row_ids)) == len(row_ids)
