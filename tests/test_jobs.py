from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force, builders
from tests.builders import make_line
from tests.comparing import assert_same_rows, rows
from tillroll.jobs import erasure, monthly_report, publishing, star_schema
from tillroll.jobs.analysis import run_sales_analysis
from tillroll.plans.files import sales_analysis_run
from tillroll.schema import CLEAN_TYPES, MONTH_KEYS
from tillroll.sources import csv_files, store
from tillroll.sources.csv_files import read_sales_csv

JANUARY_LINE = make_line(invoice_date="2024-01-15 10:00:00", description=None)
FEBRUARY_LINE = make_line(invoice_date="2024-02-15 10:00:00")
UNDATED_LINE = make_line(invoice_date=None)


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def group_by_section(report_df):
    sections = {}
    for section, position, label, _, value in sorted(rows(report_df)):
        sections.setdefault(section, []).append((label, value))
        assert position == len(sections[section])
    return sections


def test_analysis_reports_metrics_and_writes_archive_and_store(spark, tmp_path, capsys):
    source = tmp_path / "sales.csv"
    target = tmp_path / "out"
    source.write_text(builders.SMALL_EXPORT)
    report = group_by_section(run_sales_analysis(spark, str(source), target.as_uri()))

    assert report["rows"] == [("raw", 15), ("clean", 9), ("stored", 9)]
    assert [count for _, count in report["nulls"]] == [0, 0, 2, 0, 0, 0, 2, 0]
    assert [value for _, value in report["kpi"]] == [127.61, 5, 4, 6, 25.52, 25.6]
    assert report["monthly_revenue"] == [
        ("2010-12", 54.6),
        ("2011-01", 31.01),
        ("2011-03", 42),
    ]
    assert report["top_customers"] == [
        ("14", 42),
        ("12", 30),
        ("13", 30),
        ("11", 25.61),
    ]
    assert capsys.readouterr().out.count("invoice_ts: timestamp_ntz") == 3

    archived_df, original_df = (
        read_sales_csv(spark, str(path), typed=False)
        for path in (target / "raw", source)
    )
    assert_same_rows(
        rows(archived_df.drop("file_name")), rows(original_df.drop("file_name"))
    )
    footers = map(pq.read_metadata, get_parquet_mtimes(target / "clean"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }
    assert (
        group_by_section(
            run_sales_analysis(spark, str(source), str(target), preview=False)
        )
        == report
    )


def test_analysis_matches_reference_on_generated_exports(spark, medium_data):
    lines = [record[1:] for record in brute_force.read_export_lines(medium_data)]
    clean_rows = brute_force.clean_lines(lines)
    report = group_by_section(sales_analysis_run(spark, medium_data))

    def get_top_ten(key_indices, measure_index):
        totals = Counter()
        for row in clean_rows:
            totals[tuple(row[index] for index in key_indices)] += row[measure_index]
        ranked = sorted(
            totals.items(),
            key=lambda item: (-item[1], [(part is None, part) for part in item[0]]),
        )
        return [
            (None if key[0] is None else str(key[0]), float(total))
            for key, total in ranked[:10]
        ]

    assert report["rows"] == [
        ("raw", len(lines)),
        ("clean", len(clean_rows)),
        ("stored", len(clean_rows)),
    ]
    assert [count for _, count in report["nulls"]] == [
        column.count(None) for column in zip(*lines)
    ]
    assert report["top_products_by_quantity"] == get_top_ten((1, 2), 3)
    assert report["top_products_by_revenue"] == get_top_ten((1, 2), 8)
    assert report["revenue_by_country"] == get_top_ten((7,), 8)
    assert report["top_customers"] == get_top_ten((6,), 8)
    assert report["kpi"][0] == ("revenue", float(sum(row[8] for row in clean_rows)))
    assert report["monthly_revenue"][0][0] is None
    assert sum(value for _, value in report["monthly_revenue"]) == pytest.approx(
        report["kpi"][0][1]
    )


def test_analysis_without_exports_reports_zeros(spark, empty_data):
    report = group_by_section(sales_analysis_run(spark, empty_data))
    assert set(report) == {"rows", "nulls", "kpi"}
    assert [value for _, value in report["kpi"]] == [None, 0, 0, 0, None, None]


@pytest.mark.parametrize("layout", [(), MONTH_KEYS])
@pytest.mark.parametrize("records", [[JANUARY_LINE, UNDATED_LINE], [UNDATED_LINE], []])
def test_publish_fully_overwrites_existing_store(
    spark, configure, tmp_path, layout, records
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store.publish(builders.make_clean_df(spark, [FEBRUARY_LINE]), str(tmp_path), layout)
    stored_df, count = store.publish(
        builders.make_clean_df(spark, records), str(tmp_path), layout
    )
    assert (stored_df.dtypes, count) == (list(CLEAN_TYPES.items()), len(records))
    assert_same_rows(rows(stored_df), rows(builders.make_clean_df(spark, records)))


def test_publish_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_read = store.read_clean_parquet
    monkeypatch.setattr(
        store, "read_clean_parquet", lambda *args: original_read(*args).limit(1)
    )
    with pytest.raises(store.StoreValidationError, match="Wrote 2 lines"):
        store.publish(
            builders.make_clean_df(spark, [JANUARY_LINE, FEBRUARY_LINE]), str(tmp_path)
        )


def test_read_period_prunes_partitions(spark, tmp_path):
    store.write_clean_parquet(
        builders.make_clean_df(spark, [JANUARY_LINE, FEBRUARY_LINE]),
        str(tmp_path),
        partition_by=MONTH_KEYS,
    )
    for path in get_parquet_mtimes(tmp_path / "year=2024" / "month=1"):
        # Corrupt the file so the query fails if this partition is scanned.
        path.write_bytes(b"not parquet")
    assert rows(
        store.read_period(spark, str(tmp_path), (2024, 2), (2025, 1)).select(
            "quantity", "month"
        )
    ) == [(1, 2)]


def test_merge_appends_only_new_rows_without_rewriting_files(spark, tmp_path):
    publishing.merge_delivery(
        builders.make_typed_df(spark, [JANUARY_LINE, UNDATED_LINE]), str(tmp_path)
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    batch_df = builders.make_typed_df(
        spark, [JANUARY_LINE, UNDATED_LINE, FEBRUARY_LINE, FEBRUARY_LINE]
    )

    report = publishing.merge_delivery(batch_df, str(tmp_path))
    assert_same_rows(
        rows(report), [(2024, 1, 1, 0, 1), (2024, 2, 0, 1, 1), (None, None, 1, 0, 1)]
    )
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert {
        path.parent.name for path, _ in mtimes_after.items() - mtimes_before.items()
    } == {"month=2"}

    publishing.merge_delivery(batch_df, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_after


@pytest.fixture
def fragmented_store(spark, tmp_path):
    """Return the path and rows of a store with two files each in the February and null-date partitions."""
    batches = [
        [JANUARY_LINE, FEBRUARY_LINE, UNDATED_LINE],
        [{**FEBRUARY_LINE, "quantity": 2}, {**UNDATED_LINE, "quantity": 2}],
    ]
    for batch in batches:
        store.merge(builders.make_clean_df(spark, batch), str(tmp_path))
    return str(tmp_path), rows(builders.make_clean_df(spark, batches[0] + batches[1]))


def test_compaction_rewrites_only_fragmented_partitions(spark, fragmented_store):
    path, expected = fragmented_store
    january_mtimes = get_parquet_mtimes(Path(path, "year=2024", "month=1"))
    assert [store.compact(spark, path) for _ in range(2)] == [2, 0]
    assert (
        len(get_parquet_mtimes(path)) == 3
        and january_mtimes.items() <= get_parquet_mtimes(path).items()
    )
    assert_same_rows(rows(store.read_clean_parquet(spark, path)), expected)


def test_compaction_recovers_rows_after_interrupted_run(
    spark, fragmented_store, monkeypatch
):
    (path, expected), original_write = fragmented_store, store._write

    def write_partially_and_fail(df, *args, scope):
        if scope == "static":
            return original_write(df, *args, scope)
        original_write(df.limit(1), *args, scope)
        raise OSError("simulated outage")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated outage"
    ):
        patch.setattr(store, "_write", write_partially_and_fail)
        store.compact(spark, path)
    assert store.read_clean_parquet(spark, path).count() < len(expected)
    store.compact(spark, path)
    assert_same_rows(rows(store.read_clean_parquet(spark, path)), expected)


def test_merge_rejects_unpartitioned_store(spark, tmp_path):
    store.write_clean_parquet(
        builders.make_clean_df(spark, [JANUARY_LINE]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="flat store"):
        store.merge(builders.make_clean_df(spark, [FEBRUARY_LINE]), str(tmp_path))


def test_file_sink_directory_is_rejected_without_modification(spark, fragmented_store):
    path, _ = fragmented_store
    Path(path, "_spark_metadata").mkdir()
    mtimes_before = get_parquet_mtimes(path)
    for operation in (
        lambda: store.merge(builders.make_clean_df(spark, [make_line()]), path),
        lambda: store.compact(spark, path),
    ):
        with pytest.raises(ValueError, match="file sink"):
            operation()
    assert get_parquet_mtimes(path) == mtimes_before


def test_report_recovers_from_failure_between_store_and_report_writes(spark, tmp_path):
    paths = str(tmp_path / "store"), str(tmp_path / "report")
    monthly_report.create_report(
        builders.make_typed_df(spark, [JANUARY_LINE, FEBRUARY_LINE]), *paths
    )
    january_mtimes = get_parquet_mtimes(tmp_path / "report" / "year=2024" / "month=1")
    batch = [{**FEBRUARY_LINE, "quantity": 4}, UNDATED_LINE]

    store.merge(builders.make_clean_df(spark, batch), paths[0])
    for _ in range(2):
        monthly_report.update_report(builders.make_typed_df(spark, batch), *paths)
        assert_same_rows(
            rows(monthly_report.read_report(spark, paths[1]).drop("country")),
            [(2024, 1, 1, 1, 1, 1), (2024, 2, 2, 5, 1, 1), (None, None, 1, 1, 1, 1)],
        )
    assert (
        get_parquet_mtimes(tmp_path / "report" / "year=2024" / "month=1")
        == january_mtimes
    )


def test_quarantine_overwrites_previously_rejected_rows(spark, tmp_path):
    publishing.quarantine_rejected_rows(
        builders.raw(spark, [make_line(quantity=0)]), str(tmp_path)
    )
    rejected_df = publishing.quarantine_rejected_rows(
        builders.raw(spark, [make_line(unit_price=0.00004), make_line()]), str(tmp_path)
    )
    assert rows(rejected_df.select("unit_price", "reason")) == [(0.00004, "bad_price")]


def test_customer_scd2_tracks_country_changes_with_deterministic_keys(spark, tmp_path):
    countries_by_day = {
        1: [None],
        2: ["B", "A"],
        3: [None],
        4: ["B", "B", "A"],
        5: ["A"],
    }
    lines = [
        make_line(invoice_date=f"2024-01-0{day} 10:00:0{second}", country=country)
        for day, countries in countries_by_day.items()
        for second, country in enumerate(countries)
    ]
    clean_df = builders.make_clean_df(
        spark, [*lines, make_line(invoice_date=None, stock_code=None)]
    )
    facts = rows(star_schema.publish_star_schema(clean_df, str(tmp_path)).facts)
    schema = star_schema.publish_star_schema(clean_df.repartition(3), str(tmp_path))
    assert_same_rows(rows(schema.facts), facts)
    jan_2, jan_4, jan_5 = (date(2024, 1, day) for day in (2, 4, 5))
    assert sorted(rows(star_schema.sales_by_customer_version(schema))) == [
        (7, 0, None, None, None, 2, 2, 2),
        (7, 1, "A", jan_2, jan_4, 3, 1, 3),
        (7, 2, "B", jan_4, jan_5, 3, 1, 3),
        (7, 3, "A", jan_5, None, 1, 1, 1),
    ]
    with pytest.raises(store.StoreValidationError, match="customer_key"):
        star_schema.check_referential_integrity(
            schema._replace(customers=schema.customers.union(schema.customers)),
            len(facts),
        )


@pytest.mark.parametrize(
    ("module", "writer", "copy"),
    [(store, "publish", "store"), (csv_files, "write_raw_csv", "raw")],
)
def test_interrupted_erasure_resumes_and_removes_id_from_all_files(
    spark, tmp_path, monkeypatch, module, writer, copy
):
    lapsed = [
        make_line(customer_id=987654.7),
        make_line(customer_id=987654.0, invoice_date=None),
    ]
    retained = [
        JANUARY_LINE,
        {**FEBRUARY_LINE, "quantity": -1},
        make_line(customer_id=8.0, invoice_date=None),
    ]
    paths = (str(tmp_path / "raw"), str(tmp_path / "store"))
    original_write = getattr(module, writer)
    csv_files.write_raw_csv(builders.raw(spark, lapsed + retained), paths[0])
    store.publish(
        builders.make_clean_df(spark, lapsed + retained), paths[1], MONTH_KEYS
    )

    def write_partially_and_fail(df, path, *args):
        if not path.endswith(copy):
            return original_write(df, path, *args)
        original_write(df.limit(1), path, *args)
        raise OSError("simulated outage")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated outage"
    ):
        patch.setattr(module, writer, write_partially_and_fail)
        erasure.erase_lapsed_customers(spark, *paths, date(2024, 2, 15))
    report = erasure.erase_lapsed_customers(spark, *paths, date(2024, 2, 15))
    assert_same_rows(
        rows(report.select("month", "n_archived", "n_kept")),
        [(1, 2, 1), (2, 1, 0), (None, 2, 1)],
    )
    assert (tmp_path / "store" / "year=2024").exists()
    assert not any("987654" in file.read_text() for file in tmp_path.rglob("*.csv"))
    assert not any(
        "987654" in str(pq.ParquetFile(file).read().to_pylist())
        for file in get_parquet_mtimes(tmp_path)
    )


def test_erasure_writes_csv_once_and_preserves_gzip_compression(
    spark, tmp_path, monkeypatch
):
    lines = [make_line(customer_id=987654.0), FEBRUARY_LINE]
    paths = (str(tmp_path / "raw"), str(tmp_path / "store"))
    original_write = csv_files.write_raw_csv
    written_paths = []
    original_write(builders.raw(spark, lines), paths[0], gzip=True)
    store.publish(builders.make_clean_df(spark, lines), paths[1])

    def record_and_write(df, path, *args):
        written_paths.append(path)
        original_write(df, path, *args)

    monkeypatch.setattr(csv_files, "write_raw_csv", record_and_write)
    report = erasure.erase_lapsed_customers(spark, *paths, date(2024, 2, 15))
    assert_same_rows(rows(report), [(2024, 1, 1, 1, 1, 0, 0), (2024, 2, 1, 0, 0, 1, 1)])
    assert_same_rows(
        rows(csv_files.read_raw_csv(spark, paths[0]).select("customer_id")),
        [(None,), (7.0,)],
    )
    assert written_paths == [paths[0]]
    assert {file.suffix for file in (tmp_path / "raw").glob("part-*")} == {".gz"}
    assert not any(
        "987654" in str(pq.ParquetFile(file).read().to_pylist())
        for file in get_parquet_mtimes(tmp_path)
    )
