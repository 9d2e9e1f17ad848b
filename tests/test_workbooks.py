import zipfile

import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import HEADER_LINE, make_cells, make_workbook
from tests.comparing import assert_same_rows, rows
from tillroll.jobs.conversion import convert_workbooks_to_csv
from tillroll.plans import files
from tillroll.schema import HEADER
from tillroll.sources import workbooks

SHARED_STRINGS = [
    '<r><rPr><b/></rPr><t>RED</t></r><r><t xml:space="preserve"> MUG </t></r><rPh><t>hint</t></rPh>',
    "<t>CR_x000D_\nLF _x005F_x0041_</t>",
]

# Synthetic workbooks; the last four are intentionally corrupt.
EDGE_CASE_WORKBOOKS = {
    "ledger.xlsx": make_workbook(
        {
            1: make_cells(*HEADER, "Note"),
            2: make_cells(
                3005000000.0,
                85123,
                '7" A, B\\',
                6,
                45306.416666666664,
                1.6799999999999999,
                11,
                " É ",
            ),
            3: '<c r="C3" t="s"><v>0</v></c><c r="F3"><v>1E-5</v></c><c r="H3" t="s"><v>1</v></c>',
            4: make_cells(None, ""),
            5: '<c r="AA5"><v>1</v></c>',
            9: '<c r="A9" t="str"><f>A2</f><v>C1</v></c>'
            + make_cells(1e21, None, 2.5, 45306.999999, "1,5", 11.7),
            10: make_cells(None, None, None, None, 1e12),
            11: '<c r="D11" t="e"><v>#N/A</v></c><c t="d"><v>2024-01-15T10:00:00.000Z</v></c>',
        },
        SHARED_STRINGS,
    ),
    "mac.XLSX": make_workbook(
        {2: make_cells("2", None, None, None, 43844.5)}, properties='date1904="true"'
    ),
    "header.xlsx": make_workbook({1: make_cells(*HEADER[:7], "country")}),
    "half.xlsx": make_workbook(
        {1: make_cells(*HEADER), 2: make_cells("lost")}, sheet_end="<row"
    ),
    "cut.xlsx": make_workbook({1: make_cells(*HEADER)})[:300],
    "text.xlsx": b"not a workbook",
    "empty.xlsx": b"",
}
UNREADABLE_FILES = ["cut.xlsx", "empty.xlsx", "half.xlsx", "text.xlsx"]
EXPECTED_RECORDS = [
    (
        "ledger.xlsx",
        2,
        "3005000000",
        "85123",
        '7" A, B\\',
        "6",
        "2024-01-15 10:00:00",
        "1.68",
        "11.0",
        " É ",
    ),
    (
        "ledger.xlsx",
        3,
        None,
        None,
        "RED MUG ",
        None,
        None,
        "0.00001",
        None,
        "CR\r\nLF _x0041_",
    ),
    (
        "ledger.xlsx",
        9,
        "C1",
        "1" + "0" * 21,
        None,
        "2.5",
        "2024-01-16 00:00:00",
        "1,5",
        "11.7",
        None,
    ),
    ("ledger.xlsx", 10, None, None, None, None, "1000000000000", None, None, None),
    (
        "ledger.xlsx",
        11,
        None,
        None,
        None,
        "#N/A",
        "2024-01-15 10:00:00",
        None,
        None,
        None,
    ),
    ("mac.XLSX", 2, "2", None, None, None, "2024-01-15 12:00:00", None, None, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("workbooks")
    for name, content in {**EDGE_CASE_WORKBOOKS, "notes.txt": b"ignored"}.items():
        (path / name).write_bytes(content)
    return str(path)


@pytest.fixture(scope="module")
def generated_records(medium_data):
    records = []
    for file in brute_force.table(medium_data, "workbooks"):
        try:
            sheet = brute_force.read_sheet_rows(file["content"])
        except zipfile.BadZipFile:
            continue
        records += [
            (file["file_name"], row_no, *fields)
            for row_no, fields in sheet.items()
            if row_no > 1
        ]
    return records


def test_cells_are_formatted_as_csv_export_strings(spark, folder):
    assert_same_rows(
        rows(workbooks.read_sales_workbooks(spark, folder, typed=False)),
        EXPECTED_RECORDS,
    )


@pytest.mark.parametrize(
    ("sheet_end", "sizes"),
    [("</sheetData></worksheet>", [4096, 4096, 1808]), ("<row", [1])],
)
def test_large_sheet_is_decoded_in_bounded_batches_unless_truncated(sheet_end, sizes):
    content = make_workbook(
        {row_no: make_cells(row_no) for row_no in range(1, 10_001)}, sheet_end=sheet_end
    )
    batches = workbooks._decode_workbooks(
        0, [pa.record_batch({"file_name": ["large.xlsx"], "content": [content]})]
    )
    assert [len(batch) for batch in batches] == sizes


def test_reads_sheet_by_index(spark, folder):
    drafts_df = workbooks.read_sales_workbooks(spark, f"{folder}/ledger.xlsx", sheet=1)
    assert rows(drafts_df.select("row_no", "invoice_no")) == [(2, "DRAFT")]


def test_shapes_include_every_workbook(spark, folder):
    expected = [
        ("ledger.xlsx", True, "Ledger", 9, 5, True),
        ("mac.XLSX", True, "Ledger", 0, 1, False),
        ("header.xlsx", True, "Ledger", 8, 0, False),
        *((name, False, None, None, None, None) for name in UNREADABLE_FILES),
    ]
    assert_same_rows(
        rows(workbooks.workbook_shapes(workbooks.read_sheet_rows(spark, folder))),
        expected,
    )


def test_conversion_overwrites_output_and_reports_unreadable_files(
    spark, folder, tmp_path, caplog
):
    for _ in range(2):
        result = convert_workbooks_to_csv(spark, folder, str(tmp_path))
    assert (result.n_rows, result.n_columns) == (6, 8)
    assert sorted(name for (name,) in rows(result.unreadable)) == UNREADABLE_FILES
    assert all(name in caplog.text for name in UNREADABLE_FILES)

    contents = [path.read_bytes().decode() for path in tmp_path.glob("*.csv")]
    assert all(content.startswith(HEADER_LINE) for content in contents)
    actual = [
        brute_force.normalise_fields(record)
        for text in contents
        for record in brute_force.parse_csv_records(text)[1:]
    ]
    assert_same_rows(actual, [record[2:] for record in EXPECTED_RECORDS])


def test_conversion_refuses_to_overwrite_source(spark, folder):
    with pytest.raises(ValueError, match="would destroy"):
        convert_workbooks_to_csv(spark, folder, f"file://{folder}/")


def test_generated_workbook_scan_matches_reference(
    spark, medium_data, generated_records
):
    expected = [
        (*record[:2], *brute_force.parse_fields(record[2:]))
        for record in generated_records
    ]
    assert_same_rows(
        rows(files.workbook_scan(spark, medium_data)),
        brute_force.decimals_to_floats(expected),
    )


def test_generated_workbook_shapes_match_file_and_row_counts(
    spark, medium_data, generated_records
):
    shapes = files.workbook_shapes(spark, medium_data).collect()
    assert len(shapes) == len(brute_force.table(medium_data, "workbooks"))
    assert sum(shape.n_rows for shape in shapes if shape.readable) == len(
        generated_records
    )


def test_generated_workbooks_round_trip_through_csv(
    spark, medium_data, generated_records
):
    assert_same_rows(
        rows(files.workbook_to_csv(spark, medium_data)),
        [record[2:] for record in generated_records],
    )


def test_store_built_via_csv_matches_direct_cleaning(
    spark, medium_data, generated_records
):
    expected = brute_force.clean_lines(
        brute_force.parse_fields(record[2:]) for record in generated_records
    )
    assert_same_rows(
        rows(files.workbook_to_clean_store(spark, medium_data)),
        brute_force.decimals_to_floats(expected),
    )
