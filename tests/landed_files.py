"""Small writers that land test rows as the five file formats."""

from __future__ import annotations

import csv
import json
import os
import zipfile
from xml.sax.saxutils import escape


def write_csv(path, header, rows, sep=","):
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, delimiter=sep, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def write_json(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        json.dump([dict(zip(header, r)) for r in rows], f, ensure_ascii=False, indent=2)


def write_xml(path, header, rows, root="events", tag="event"):
    parts = [f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>\n']
    for r in rows:
        parts.append(f"  <{tag}>" + "".join(
            f"<{c}>{escape(v)}</{c}>" for c, v in zip(header, r) if v is not None) + f"</{tag}>\n")
    parts.append(f"</{root}>\n")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(parts))


def _cell_text(v: str) -> str:
    out = []
    for ch in v:
        out.append(f"_x{ord(ch):04X}_" if ord(ch) < 32 and ch not in "\t\n\r" else escape(ch))
    return "".join(out)


def write_workbook(path, header, rows, bool_column="is_active", shared=False):
    """A minimal workbook: first sheet, header row; TRUE/FALSE in ``bool_column`` as booleans."""
    strings: list[str] = []
    sheet = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, row in enumerate([header] + rows, start=1):
        sheet.append(f'<row r="{r}">')
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if r > 1 and header[c] == bool_column and v in ("TRUE", "FALSE"):
                sheet.append(f'<c r="{ref}" t="b"><v>{1 if v == "TRUE" else 0}</v></c>')
            elif shared:
                strings.append(v)
                sheet.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                sheet.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_cell_text(v)}</t></is></c>')
        sheet.append("</row>")
    sheet.append("</sheetData></worksheet>")
    ns = "http://schemas.openxmlformats.org"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", f'<Types xmlns="{ns}/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{ns}/spreadsheetml/2006/main" xmlns:r="{ns}/officeDocument/2006/relationships">'
                    '<sheets><sheet name="data" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{ns}/package/2006/relationships">'
                    f'<Relationship Id="rId7" Type="{ns}/officeDocument/2006/relationships/worksheet" '
                    'Target="worksheets/data.xml"/></Relationships>')
        zf.writestr("xl/worksheets/data.xml", "".join(sheet))
        if shared:
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}/spreadsheetml/2006/main">' + "".join(
                f'<si><t xml:space="preserve">{_cell_text(s)}</t></si>' for s in strings) + "</sst>")


WRITERS = {
    "customers": lambda p, h, r: write_csv(p, h, r, ","),
    "payments": lambda p, h, r: write_csv(p, h, r, "^"),
    "orders": write_json,
    "events": write_xml,
    "products": write_workbook,
}


def land(folder: str, source: str, files: dict[str, tuple[list[str], list[list]]]) -> str:
    """Write ``{file name: (header, rows)}`` for one source under ``folder/source``."""
    target = os.path.join(folder, source)
    os.makedirs(target, exist_ok=True)
    for name, (header, rows) in files.items():
        WRITERS[source](os.path.join(target, name), header, rows)
    return target
