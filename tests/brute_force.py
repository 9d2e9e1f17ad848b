"""Brute-force Python reference implementations used to verify the library's results."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.dom import minidom

import pandas as pd
import pyarrow.parquet as pq

from tests.comparing import run_sql
from tillroll.plans.cleaning import CLEAN_SALES_SQL
from tillroll.schema import HEADER


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def load_clean_sales(data_dir):
    """Return the cleaned sales in ``data_dir`` as a pandas DataFrame, computed without Spark."""
    columns, rows = run_sql(data_dir, CLEAN_SALES_SQL)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def stock_codes_by(sales_pdf, key):
    """Return the set of non-null stock codes for each value of ``key``."""
    return (
        sales_pdf.dropna(subset="stock_code").groupby(key).stock_code.agg(set).to_dict()
    )


def parse_csv_records(content):
    """Parse CSV content into records, including the header."""
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


def normalise_fields(record):
    return [field or None for field in (record + [""] * 8)[:8]]


def parse_fields(fields):
    """Cast the eight string fields to their column types, keeping the price as a Decimal."""
    invoice, code, description, quantity, date, price, customer, country = fields
    quantity = (
        int(quantity) if re.fullmatch(r" *[+-]?[0-9]+ *", quantity or "") else None
    )
    price = _parse_decimal(price)
    customer = _parse_decimal(customer)
    return (
        invoice,
        code,
        description,
        quantity if quantity is not None and -(2**31) <= quantity < 2**31 else None,
        _parse_timestamp(date),
        (
            _round_half_up(price, 4)
            if price is not None and abs(price) < Decimal("9999999999.99995")
            else None
        ),
        (
            int(customer)
            if customer is not None and -(2**63) - 1 < customer < 2**63
            else None
        ),
        country,
    )


def clean_lines(lines):
    valid = {
        line
        for line in lines
        if line[6] is not None and (line[3] or 0) > 0 and (line[5] or 0) > 0
    }
    return [
        (
            *row,
            _round_half_up(row[3] * row[5], 2),
            row[4] and row[4].month,
            row[4] and row[4].year,
        )
        for row in valid
    ]


def decimals_to_floats(rows):
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def read_export_lines(data_dir):
    """Return the file name and parsed values for each record in the CSV exports."""
    return [
        (file["file_name"], *parse_fields(normalise_fields(record)))
        for file in table(data_dir, "csv_exports")
        for record in parse_csv_records(file["content"])[1:]
    ]


def parse_message(value):
    """Parse a JSON message into typed values, or return None if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(
            value.decode(),
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except (AttributeError, ValueError):
        return None
    return (
        parse_fields([body.get(name) for name in HEADER])
        if isinstance(body, dict)
        else None
    )


def read_sheet_rows(content):
    """Read columns A-H of the first sheet as text, keyed by row number. Assumes the standard XLSX layout."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    uses_1904_epoch = find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    ) in ("1", "true")
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    rows = defaultdict(lambda: [None] * 8)
    for cell in find_elements(
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "c",
    ):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        if cell_type:
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "t")
            )
        elif address[0] == "E":
            value = str(
                epoch + timedelta(seconds=round(Decimal(get_text(cell, "v")) * 86400))
            )
        else:
            value = format(Decimal(repr(float(get_text(cell, "v")))), "f")
            value = value if address[0] in "FG" else value.removesuffix(".0")
        if value:
            rows[int(address[1:])]["ABCDEFGH".index(address[0])] = value
    return rows


def _parse_decimal(text):
    return (
        Decimal(text)
        if re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
        )
        else None
    )


def _parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def _round_half_up(number, places):
    return number.quantize(Decimal(10) ** -places, ROUND_HALF_UP)
