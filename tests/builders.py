"""Test data builders. All rows, files and messages are synthetic, and some are intentionally malformed."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.operators.cleaning import clean_sales, conform_to_schema
from tillroll.schema import HEADER
from tillroll.sources.tables import TABLE_TYPES

HEADER_LINE = ",".join(HEADER)

# Covers exact and near duplicates, a changed description, a year boundary, CSV quoting, sub-penny prices,
# a cancelled sale, a row for each cleaning rule, a month without sales and tied ranks.
SMALL_EXPORT = f"""{HEADER_LINE}
1001,MUG,RED MUG,6,2010-12-01 08:26:00,2.55,11.0,United Kingdom
1001,MUG,RED MUG,6,2010-12-01 08:26:00,2.55,11.0,United Kingdom
1001,MUG,RED MUG,2,2010-12-01 08:26:00,2.55,11.0,United Kingdom
1001,CARD,"CARD , SMALL",10,2010-12-01 08:26:00,0.42,11.0,United Kingdom
1002,MUG,RED MUG LARGE,4,2010-12-31 23:59:59,3.00,12.0,France
1002,POST,POSTAGE,1,2010-12-31 23:59:59,18.00,12.0,France
1003,FRAME,"7"" FRAME",3,2011-01-01 00:00:00,10.00,13.0,Germany
1004,LAMP,"TWO
LINES",1,2011-01-15 10:00:00,1.005,11.0,United Kingdom
1004,PIN,,1,2011-01-15 10:00:00,0.001,11.0,United Kingdom
1005,CARD,"CARD , SMALL",100,2011-03-02 12:00:00,0.42,14.0,United Kingdom
C1006,CARD,"CARD , SMALL",-100,2011-03-02 12:10:00,0.42,14.0,United Kingdom
1007,MUG,RED MUG,5,2011-03-03 09:00:00,2.55,,United Kingdom
1008,MUG,RED MUG,0,2011-03-04 09:00:00,2.55,12.0,France
1009,MUG,RED MUG,1,2011-03-05 09:00:00,0.0,12.0,France
1010,Z9,,-1,2011-03-06 09:00:00,-5.0,,United Kingdom
"""

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_line(**overrides):
    """Build a raw invoice line from valid defaults and the given overrides."""
    defaults = {
        "invoice_no": "1",
        "stock_code": "MUG",
        "description": "RED MUG",
        "quantity": 1,
        "invoice_date": "2024-01-15 10:00:00",
        "unit_price": 1.0,
        "customer_id": 7.0,
        "country": "Norvalia",
    }
    return {**defaults, **overrides}


def make_arrow_table(name, records):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_TYPES[name].items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def raw(spark, records):
    return spark.createDataFrame(make_arrow_table("invoice_lines", records))


def make_typed_df(spark, records):
    return conform_to_schema(raw(spark, records))


def make_clean_df(spark, records):
    return clean_sales(make_typed_df(spark, records))


def write_tables(data_dir, **tables):
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_file_records(contents):
    start = datetime(2024, 1, 1)
    return [
        {
            "file_name": name,
            "modified_at": start + timedelta(days=day),
            "content": content,
        }
        for day, (name, content) in enumerate(contents.items())
    ]


def make_edge_case_tables():
    """Build history and feed tables with low-cardinality keys (to force ties) and edge cases in most rows."""
    rng = random.Random(5)
    dst_timestamps = ["2024-03-10 02:30:00", "2024-11-03 01:30:00"]
    edge_cases = {
        "invoice_no": [None, "", " 3", "C3", "\r3", "#3"],
        "stock_code": [None, "", "p1", "P1 ", "Ａ", "\U0001f600"],
        "description": [
            None,
            "",
            " ",
            'A "B", C\\',
            "TWO\nLINES",
            "CR\r\nLF",
            "\rX",
            "CRÈME",
            "CRÈME",
        ],
        "quantity": [None, 0, -1, -2, -3, 900, 2**31 - 1, -(2**31)],
        "invoice_date": [
            None,
            "",
            "pending",
            "2023-02-29 10:00:00",
            "2024-01-05",
            *dst_timestamps,
        ],
        "unit_price": [
            None,
            0.0,
            -1.0,
            float("nan"),
            float("inf"),
            0.001,
            0.145,
            0.00004,
            1.00005,
            1e10,
        ],
        "customer_id": [None, float("nan"), 3.7, -2.5, 2.0**40, 1e19],
        "country": [None, "", "NORVALIA", " Norvalia", "Tarn, Isle of", "Şirvale\r"],
    }

    def make_random_line(timestamp):
        record = make_line(
            invoice_no=str(rng.randrange(80)),
            stock_code=f"P{min(rng.randrange(14), rng.randrange(14))}",
            description=rng.choice(["MUG", "MUG", "BIG MUG"]),
            quantity=rng.choice([1, 1, 2, 3, -1, -2]),
            invoice_date=str(timestamp),
            unit_price=rng.choice([1.0, 1.5, 2.25]),
            customer_id=float(min(rng.randrange(23), rng.randrange(23))),
            country=rng.choice(["Norvalia", "Norvalia", "Drovenia", "Vostrana"]),
        )
        return {
            key: rng.choice(edge_cases[key]) if rng.random() < 0.1 else record[key]
            for key in record
        }

    months = [
        datetime(year, month, 1)
        for year in (2023, 2024)
        for month in (1, 2, 3, 5, 8, 9, 10, 12)
    ]
    history = [
        make_random_line(
            rng.choice(months) + timedelta(hours=rng.randrange(0, 200, 25))
        )
        for _ in range(1500)
    ]
    history += rng.choices(history, k=150)

    feed = []
    for hour in range(0, 24 * 12, 6):
        received_at = datetime(2025, 2, 26, 2, 30) + timedelta(hours=hour)
        delays = rng.choices(
            [0, 0, 0, 6, 6, 23.99, 24, 30, 24 * 100, -6, -23.99, -24, -24 * 400], k=30
        )
        lines = [
            make_random_line(received_at - timedelta(hours=delay)) for delay in delays
        ]
        duplicates = rng.choices(history, k=2) + rng.choices(feed[-100:] + lines, k=4)
        feed += [
            {**record, "batch_id": hour, "received_at": received_at}
            for record in lines + duplicates
        ]
    return {"invoice_lines": history, "invoice_feed": feed}


def make_workbook(
    rows, shared_strings=(), properties="", sheet_end="</sheetData></worksheet>"
):
    """Build an XLSX file whose first sheet, stored as sheet2.xml, holds ``rows`` (cell XML by row number)."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def make_rels(*targets):
        items = "".join(
            f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{items}</Relationships>'

    def make_sheet(sheet_rows, closing_tags):
        body = "".join(
            f'<row r="{row_number}">{cells}</row>'
            for row_number, cells in sheet_rows.items()
        )
        return f"<worksheet {main_xmlns}><sheetData>{body}{closing_tags}"

    sheets_xml = '<sheet name="Ledger" sheetId="2" r:id="r1"/><sheet name="Drafts" sheetId="1" r:id="r0"/>'
    workbook_body = f"<workbookPr {properties}/><sheets>{sheets_xml}</sheets>"
    parts = {
        "_rels/.rels": make_rels(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{workbook_body}</workbook>',
        "xl/_rels/workbook.xml.rels": make_rels(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": make_sheet(
            {1: make_cells(*HEADER), 2: make_cells("DRAFT")}, "</sheetData></worksheet>"
        ),
        "xl/worksheets/sheet2.xml": make_sheet(rows, sheet_end),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, markup in parts.items():
            archive.writestr(name, markup)
    return buffer.getvalue()


def make_cells(*values):
    """Build a row's cell XML, starting at column A, from inline strings, numbers and None (an empty cell)."""
    markup = []
    for value in values:
        if isinstance(value, str):
            markup.append(f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>')
        else:
            markup.append("<c/>" if value is None else f"<c><v>{value!r}</v></c>")
    return "".join(markup)
