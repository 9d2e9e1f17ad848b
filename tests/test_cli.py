import pyarrow.parquet as pq
import pytest

from tests import builders
from tillroll.cli import main
from tillroll.schema import HEADER


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def exports(tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        (exports_dir / name).write_text(builders.SMALL_EXPORT)
    return exports_dir


def test_check_merge_report_and_compact_commands(run, exports, tmp_path):
    assert run("check-exports", exports).count("first.csv") == 2
    assert "54.60" in run("merge", exports, tmp_path / "store")
    assert "127.61" in run("report", tmp_path / "store")
    assert "73.01" in run(
        "report",
        tmp_path / "store",
        "--name",
        "kpi_summary",
        "--months",
        "2011-01",
        "2011-12",
    )
    assert "54.60" in run("compact", tmp_path / "store")


def test_analyse_refuses_to_overwrite_its_input(run, tmp_path):
    with pytest.raises(ValueError, match="would destroy"):
        run("analyse", tmp_path / "raw", tmp_path)


def test_load_workbooks_command(run, tmp_path):
    sheet = {
        1: builders.make_cells(*HEADER),
        2: builders.make_cells(1, "MUG", "RED MUG", 3, 45306.5, 0.145, 11, "Norvalia"),
    }
    (tmp_path / "ledger.xlsx").write_bytes(builders.make_workbook(sheet))
    assert "0.44" in run(
        "load-workbooks", tmp_path / "ledger.xlsx", tmp_path / "csv", tmp_path / "store"
    )


def test_stream_processes_available_data_and_stops(run, exports, tmp_path):
    assert run("stream", "csv-ingest", exports, tmp_path / "job").count("POSTAGE") == 1


def test_query_writes_parquet_output(run, small_data, tmp_path):
    run("query", "top_customers", small_data, "--output", tmp_path / "top")
    assert pq.read_table(tmp_path / "top").num_rows == 10
