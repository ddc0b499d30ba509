"""Workbooks (``.xlsx``) read on the executors, one workbook per unit of work.

A workbook is a zip archive of XML parts and cannot be split, so each file is read
whole by one task: Spark lists and distributes the files (``binaryFile``), and a
small streaming reader turns one sheet of each file into rows of cell text. Only
what the sheets of the inputs use is decoded: shared strings, inline strings and
plain values (numbers keep their stored text, such as ``41`` or ``11634.5``).
The output has one row per sheet row: ``sheet_file, row_no, cells`` (cell texts
by column position; gaps are nulls).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

CELL_ROWS = T.StructType(
    [
        T.StructField("sheet_file", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    for _, el in ET.iterparse(book.open("xl/sharedStrings.xml")):
        if el.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
            el.clear()
    return out


def _sheet_part(book: zipfile.ZipFile, sheet: str | None) -> str:
    workbook = ET.parse(book.open("xl/workbook.xml")).getroot()
    sheets = workbook.find(f"{_MAIN}sheets")
    chosen = None
    for s in sheets:
        if sheet is None or s.get("name") == sheet:
            chosen = s.get(f"{_REL}id")
            break
    if chosen is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rels = ET.parse(book.open("xl/_rels/workbook.xml.rels")).getroot()
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == chosen:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError(f"sheet {sheet!r} has no part")


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, list]]:
    """``(row_no, cells)`` of one sheet of one workbook, streamed row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        part = _sheet_part(book, sheet)
        for _, el in ET.iterparse(book.open(part)):
            if el.tag != f"{_MAIN}row":
                continue
            row_no = int(el.get("r"))
            cells: dict[int, str] = {}
            for c in el.iter(f"{_MAIN}c"):
                ref = _CELL_REF.match(c.get("r", ""))
                col = _column_index(ref.group(1)) if ref else len(cells)
                kind = c.get("t", "n")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
                else:
                    v = c.find(f"{_MAIN}v")
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = strings[int(text)]
                if text is not None:
                    cells[col] = text
            width = max(cells) + 1 if cells else 0
            yield row_no, [cells.get(i) for i in range(width)]
            el.clear()


def scan_workbooks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Cell rows of one sheet of every workbook matching ``path`` (a file, folder or glob)."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                name = posixpath.basename(file_path)
                rows = [(name, no, cells) for no, cells in sheet_rows(bytes(content), sheet)]
                if rows:
                    yield pd.DataFrame(rows, columns=["sheet_file", "row_no", "cells"])

    return files.mapInPandas(read, CELL_ROWS)


def positional_columns(cells: DataFrame, names: list[str], skip_rows: int = 0) -> DataFrame:
    """Name the first cells of each row by position and drop the first ``skip_rows`` rows."""
    picked = [F.try_element_at("cells", F.lit(i + 1)).alias(n) if n else None for i, n in enumerate(names)]
    return cells.where(F.col("row_no") > skip_rows).select(
        "sheet_file", "row_no", *[p for p in picked if p is not None]
    )


# Cell positions of the population workbooks: state, state code, municipality code,
# name, population, remark.
POPULATION_CELLS = ["uf", "uf_code", "mun_code", "name", "population", "note"]


def population_sheet_from_workbooks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """The population workbooks as the ``population_sheet`` cell table.

    ``row_id`` is derived from file and row number, so it is stable across runs.
    """
    rows = positional_columns(scan_workbooks(spark, path, sheet), POPULATION_CELLS)
    return rows.select(F.xxhash64("sheet_file", "row_no").alias("row_id"), *rows.columns)
