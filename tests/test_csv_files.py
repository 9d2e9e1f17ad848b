import csv
import gzip
import io
import random

import pytest

from tests import brute_force, builders
from tests.builders import HEADER_LINE
from tests.comparing import assert_same_rows, rows
from tillroll.plans import files
from tillroll.schema import HEADER, RAW_TYPES
from tillroll.sources import csv_records
from tillroll.sources.csv_files import (
    read_csv_inferred,
    read_raw_csv,
    read_sales_csv,
    validate_exports,
    write_raw_csv,
)
from tillroll.streaming.sources import read_sales_stream

RECORD = "1,MUG,RED MUG,6,2024-01-15 10:00:00,2.55,11.0,Norvalia"
LONG_EXPORT = "\r\n".join(
    [HEADER_LINE, *[RECORD, '2,A,"X\nY",six', f"{RECORD},extra", ""] * 120, RECORD]
)

# Synthetic exports with unusual file names and deliberately malformed records.
EDGE_CASE_EXPORTS = {
    "plain.csv": builders.SMALL_EXPORT,
    "a copy+%41.csv": builders.SMALL_EXPORT,
    "_windows.csv": "\r\n".join(
        [
            "",
            HEADER_LINE,
            RECORD,
            "",
            '2,A,"CR\r\nLF",1,,1,2,"Tarn, Isle of"',
            "3,B",
            "4,C,,1,,1,2,",
            "",
        ]
    ),
    ".mixed.gz": f'{HEADER_LINE}\n{RECORD}\r\n#5, pad ,"back\\",six,pending,NaN,"1,5",É\n{RECORD},extra\n \n,,,,,,,',
    "../up/[1]:*.csv": f"{HEADER_LINE.lower()}\n{RECORD}\n{HEADER_LINE}\n\n",
    "quoted.csv": ",".join(f'"{name}"' for name in HEADER)
    + f'\n6,L,"{"long " * 3000}",1,,1e2,1e2,""\n',
    "long.csv": LONG_EXPORT,
    "long again.csv": LONG_EXPORT,
    "long but for the end.csv": LONG_EXPORT[:-1] + "!",
    "wide.csv": f"{HEADER_LINE},Note\n{RECORD},x\n",
    "header.csv": HEADER_LINE,
    "empty.csv": "",
    "empty too.csv": "",
}


@pytest.fixture(scope="module", params=["generated", "odd"])
def exports(request, medium_data, tmp_path_factory):
    if request.param == "generated":
        return medium_data
    return builders.write_tables(
        tmp_path_factory.mktemp("exports"),
        csv_exports=builders.make_file_records(EDGE_CASE_EXPORTS),
    )


def test_scan_matches_python_csv_reader(spark, exports):
    assert_same_rows(
        rows(files.csv_scan(spark, exports)),
        brute_force.decimals_to_floats(brute_force.read_export_lines(exports)),
    )


@pytest.mark.parametrize("cut_large_files", [False, True])
def test_validation_matches_brute_force(spark, exports, monkeypatch, cut_large_files):
    if cut_large_files:
        monkeypatch.setattr(csv_records, "BLOCK_BYTES", 4000)
    export_files = brute_force.table(exports, "csv_exports")
    expected = []
    for file in export_files:
        header, *records = brute_force.parse_csv_records(file["content"]) or [None]
        normalised_rows = [brute_force.normalise_fields(record) for record in records]
        invalid_counts = [
            sum(
                row[i] is not None and brute_force.parse_fields(row)[i] is None
                for row in normalised_rows
            )
            for i in (3, 4, 5, 6)
        ]
        canonical_name = min(
            other["file_name"]
            for other in export_files
            if other["content"] == file["content"]
        )
        n_ragged = sum(len(record) != 8 for record in records)
        duplicate_of = None if canonical_name == file["file_name"] else canonical_name
        expected.append(
            (
                file["file_name"],
                header == list(HEADER),
                len(records),
                n_ragged,
                *invalid_counts,
                duplicate_of,
            )
        )
    assert_same_rows(rows(files.csv_validation(spark, exports)), expected)


def test_raw_csv_round_trips_arbitrary_text_and_floats(spark, tmp_path):
    rng, alphabet = random.Random(7), '"",\n\r \t\\a#\0É\ufeff\U0001f600'
    text_columns = [name for name, dtype in RAW_TYPES.items() if dtype == "string"]

    def make_random_line():
        texts = {
            name: "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
            for name in text_columns
        }
        return builders.make_line(
            **texts, unit_price=rng.random() * 10.0 ** rng.randrange(-300, 300)
        )

    records = [make_random_line() for _ in range(3000)]
    write_raw_csv(builders.raw(spark, records), str(tmp_path))
    assert_same_rows(
        rows(read_raw_csv(spark, str(tmp_path))),
        [record.values() for record in records],
        tolerance=0,
    )


def test_single_value_in_any_file_widens_inferred_type(spark, tmp_path):
    header = "small,large,huge,id,nan,word,date,blank"
    (tmp_path / "a.csv").write_text(
        f"{header}\r\n1,1,1,1,1,1,2024-01-15 10:00:00,\r\n", newline=""
    )
    (tmp_path / "b.csv").write_text(
        f"{header}\n+2,{2**31},{2**63},11.0,NaN,1d,2024-01-16 10:00:00,\n-3\n"
    )
    inferred_df = read_csv_inferred(spark, str(tmp_path))
    expected_types = [
        "int",
        "bigint",
        "double",
        "double",
        "double",
        "string",
        "string",
        "string",
    ]
    assert inferred_df.dtypes == list(zip(header.split(","), expected_types))
    assert sorted(rows(inferred_df.select("small"))) == [(-3,), (1,), (2,)]


def test_edge_case_header_names_are_preserved_or_disambiguated(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'file_name,"unit `price`, net.",,qty,QTY\n1,2,3,4,5\n'
    )
    inferred_df = read_csv_inferred(spark, str(tmp_path))
    assert inferred_df.columns == [
        "file_name",
        "unit `price`, net.",
        "_c2",
        "qty",
        "QTY4",
    ]
    assert rows(inferred_df) == [(1, 2, 3, 4, 5)]


def test_infers_schema_of_generated_exports(spark, medium_data):
    expected_types = ["string"] * 5 + ["double", "double", "string"]
    expected = [
        (position, name, dtype, True)
        for position, (name, dtype) in enumerate(zip(HEADER, expected_types), start=1)
    ]
    assert rows(files.csv_infer_schema(spark, medium_data)) == expected


def test_file_without_multiline_fields_is_split_into_partitions(
    spark, monkeypatch, tmp_path
):
    (tmp_path / "big.csv").write_text(
        "\r\n".join([HEADER_LINE, *(f"{n}{RECORD}" for n in range(500))]), newline=""
    )
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", 4096)
    split_df = read_sales_csv(spark, str(tmp_path), multiline=False)
    assert split_df.rdd.getNumPartitions() > 4
    assert_same_rows(rows(split_df), rows(read_sales_csv(spark, str(tmp_path))))


@pytest.mark.parametrize(("line_end", "ending"), [("\n", ""), ("\r\n", "\r\n\r\n")])
def test_large_file_is_split_only_at_record_boundaries(
    spark, tmp_path, monkeypatch, line_end, ending
):
    rng = random.Random(6)
    field_values = [
        "",
        "plain",
        "É",
        '"',
        '""',
        "a,b",
        "\n",
        '"\n"',
        "x\r\ny",
        f"\n{RECORD}\n",
        "long\n" * 60,
    ]
    records = [
        rng.choices(field_values, weights=[9] * 10 + [1], k=rng.choice([3, 8, 8, 9]))
        for _ in range(40)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([[], HEADER, *records])
    (tmp_path / "big file.csv").write_text(
        buffer.getvalue().removesuffix(line_end) + ending, newline=""
    )
    (tmp_path / "small.csv").write_text(f"{HEADER_LINE}\n{RECORD}")
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", 150)

    result_df = read_sales_csv(spark, str(tmp_path), typed=False)
    assert result_df.rdd.getNumPartitions() > 20
    expected = [
        ("big file.csv", *brute_force.normalise_fields(record)) for record in records
    ]
    assert_same_rows(rows(result_df), [*expected, ("small.csv", *RECORD.split(","))])


def test_large_file_with_unescaped_quotes_preserves_records(
    spark, tmp_path, monkeypatch
):
    record = RECORD.replace("RED MUG", '7" FRAME')
    (tmp_path / "big.csv").write_text("\n".join([HEADER_LINE, *[record] * 10]))
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", 150)
    assert (
        rows(read_sales_csv(spark, str(tmp_path)).select("description"))
        == [('7" FRAME',)] * 10
    )


@pytest.mark.parametrize(
    "way", ["one block", "many blocks", "mounted", "compressed", "stream"]
)
def test_parsing_is_consistent_across_read_modes(
    spark, configure, tmp_path, monkeypatch, way
):
    # Synthetic records with a literal CR in three positions and a quoted field that resembles CSV records.
    records = [
        '1,A,,1,,1,2,"Nor\r"',
        "\r2,B",
        "",
        '3,C,"x\r"',
        f'4,D,"{RECORD}\r\n\n""{RECORD}""\n",1',
        "5,E,y\rz",
    ]
    content = "".join(
        [
            "\r\n" * 40,
            HEADER_LINE,
            *(line_end + record for line_end in ("\n", "\r\n") for record in records),
        ]
    )
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    name, encode = (
        ("e.csv.gz", gzip.compress) if way == "compressed" else ("e.csv", bytes)
    )
    (exports_dir / name).write_bytes(encode(content.encode()))
    if way != "one block":
        monkeypatch.setattr(csv_records, "BLOCK_BYTES", 50)
    configure({"fs.viewfs.mounttable.mounted.link./exports": exports_dir.as_uri()})

    if way == "stream":
        writer = read_sales_stream(spark, str(exports_dir)).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            str(tmp_path / "lines"), checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
        lines_df = spark.read.parquet(str(tmp_path / "lines"))
    else:
        lines_df = read_sales_csv(
            spark, "viewfs://mounted/exports" if way == "mounted" else str(exports_dir)
        )
    expected = [
        ("1", None, "Nor\r"),
        ("\r2", None, None),
        ("3", "x\r", None),
        ("5", "y\rz", None),
    ]
    expected.append(("4", f'{RECORD}\r\n\n"{RECORD}"\n', None))
    assert_same_rows(
        rows(lines_df.select("invoice_no", "description", "country")), expected * 2
    )
    assert lines_df.sparkSession is spark


def test_same_named_files_in_different_directories_are_validated_separately(
    spark, tmp_path
):
    for day, records in {1: [RECORD], 2: [RECORD, RECORD, "ragged"], 3: None}.items():
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "e.csv").write_text(
            "\n".join([HEADER_LINE, *records]) if records else ""
        )
    validation_df = validate_exports(spark, str(tmp_path))
    assert sorted(rows(validation_df.select("n_records", "n_ragged"))) == [
        (0, 0),
        (1, 0),
        (3, 1),
    ]
