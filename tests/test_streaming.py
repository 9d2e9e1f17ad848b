import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import brute_force, builders
from tests.builders import make_line
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql
from tillroll.plans import streams
from tillroll.plans.inputs import cast_decimals_to_double
from tillroll.schema import HEADER, RAW_COLUMNS
from tillroll.sources import csv_records, store
from tillroll.sources.tables import read_table
from tillroll.streaming import ingest, replay, reports, sources, tables
from tillroll.workspace import get_scratch_root

NOON = datetime(2025, 3, 8, 12)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

FEED_JOBS = [
    (reports.monthly_revenue, streams.STREAM_MONTHLY_REVENUE_SQL),
    (reports.customer_totals, streams.STREAM_CUSTOMER_TOTALS_SQL),
    (reports.order_totals, streams.STREAM_ORDER_TOTALS_SQL),
    (reports.hourly_sales, streams.STREAM_HOURLY_SALES_SQL),
    (reports.top_products, streams.STREAM_TOP_PRODUCTS_SQL),
    (reports.lateness_report, streams.STREAM_LATENESS_REPORT_SQL),
    (ingest.quick_cancellations, streams.STREAM_QUICK_CANCELLATIONS_SQL),
]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def deliver(inbox, table, records):
    pq.write_table(builders.make_arrow_table(table, records), inbox / ".draft")
    (inbox / ".draft").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def make_feed_line(received_at, invoice_date, **overrides):
    return {
        "received_at": received_at,
        **make_line(invoice_date=str(invoice_date), **overrides),
    }


def make_message(received_at, invoice_date, **overrides):
    record = make_feed_line(received_at, invoice_date, **overrides)
    payload = {name: record[column] for name, column in zip(HEADER, RAW_COLUMNS)}
    return {"received_at": received_at, "msg_value": json.dumps(payload).encode()}


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def expected_on_time_lines(data_dir):
    messages = brute_force.table(data_dir, "invoice_messages")
    parsed = [
        (message["received_at"], brute_force.parse_message(message["msg_value"]))
        for message in messages
    ]
    return brute_force.clean_lines(
        row
        for received_at, row in parsed
        if row and row[4] and abs(received_at - row[4]) < DAY
    )


@pytest.mark.parametrize(
    ("make_job", "sql"), FEED_JOBS, ids=[job.__name__ for job, _ in FEED_JOBS]
)
def test_results_match_sql_with_uneven_and_retried_batches(
    spark, configure, odd_data, inbox, tmp_path, make_job, sql
):
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    feed = brute_force.table(odd_data, "invoice_feed")
    job_dir = tmp_path / "job"
    job = make_job(sources.read_feed_stream(spark, str(inbox)), str(job_dir))
    for batch in (feed[:50], feed[50:1000]):
        deliver(inbox, "invoice_feed", batch)
        job.catch_up()
    delete_last_commit(job_dir)
    deliver(inbox, "invoice_feed", feed[1000:])
    assert not job.catch_up()["behind_watermark"]
    assert_matches_sql(cast_decimals_to_double(job.read(spark)), odd_data, sql)


def test_table_recovers_from_partial_write(spark, inbox, tmp_path, monkeypatch):
    job = reports.hourly_sales(
        sources.read_feed_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    deliver(
        inbox,
        "invoice_feed",
        [make_feed_line(NOON, NOON), make_feed_line(NOON, NOON, country="Drovenia")],
    )
    job.catch_up()
    original_overwrite = tables._overwrite

    def fail_after_partial_write(df, path, *args):
        if path.endswith("/table"):
            original_overwrite(df.limit(1), path, *args)
            raise OSError("simulated outage")
        original_overwrite(df, path, *args)

    deliver(inbox, "invoice_feed", [make_feed_line(NOON, NOON + SECOND, quantity=4)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated outage"
    ):
        patch.setattr(tables, "_overwrite", fail_after_partial_write)
        job.catch_up()
    job.catch_up()
    assert_same_rows(
        rows(job.read(spark)),
        [(NOON, "Norvalia", 2, 5, 5), (NOON, "Drovenia", 1, 1, 1)],
    )


@pytest.mark.parametrize(
    "make_job", [reports.order_totals, reports.monthly_kpis, reports.lateness_report]
)
def test_table_stays_readable_when_batch_fails(
    spark, inbox, tmp_path, monkeypatch, make_job
):
    job = make_job(sources.read_feed_stream(spark, str(inbox)), str(tmp_path / "job"))
    deliver(inbox, "invoice_feed", [make_feed_line(NOON, NOON)])
    job.catch_up()
    (row_before,), original_overwrite = rows(job.read(spark)), tables._overwrite

    def fail_while_writing(df, *args):
        original_overwrite(
            df.filter("assert_true(rand() > 2 + rand(), 'simulated outage') IS NULL"),
            *args,
        )

    deliver(inbox, "invoice_feed", [make_feed_line(NOON, NOON, quantity=4)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated outage"
    ):
        patch.setattr(tables, "_overwrite", fail_while_writing)
        job.catch_up()
    assert rows(job.read(spark)) == [row_before]
    job.catch_up()
    (row_after,) = rows(job.read(spark))
    assert row_after != row_before


def test_batch_io_is_not_proportional_to_history_size(spark, tmp_path):
    log = tables.Journal(
        str(tmp_path),
        "day bigint, n bigint",
        tables.aggregate_by_key(["day"], n=F.sum),
        col("day"),
    )
    rows_written, files_read = [], []
    for batch_id in range(10):
        files_before = set(tmp_path.rglob("*.parquet"))
        files_read.append(
            len(log.rows_before(spark, batch_id, parts=[0, batch_id]).inputFiles())
        )
        for _ in range(1 + (batch_id == 3)):
            log.apply(
                spark.range(2, numPartitions=1).selectExpr(
                    f"id * {batch_id} AS day", "1 AS n"
                ),
                batch_id,
            )
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in set(tmp_path.rglob("*.parquet")) - files_before
            )
        )
    assert rows_written == [1, 2, 2, 4, 2, 2, 2, 5, 2, 2]
    assert rows(log.rows_before(spark, 10, parts=[])) == []
    assert files_read == [0, 1, 2, 3, 1, 2, 3, 4, 2, 3]
    assert sorted(rows(log.read(spark))) == [
        (0, 11),
        *((day, 1) for day in range(1, 10)),
    ]


def test_stream_resumes_after_store_merge_and_compaction(spark, inbox, tmp_path):
    job = ingest.message_ingest(
        sources.read_message_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    path = str(tmp_path / "job" / "table")
    messages = [make_message(NOON, NOON, invoice_no=str(n)) for n in range(4)]
    for i in range(2):
        deliver(inbox, "invoice_messages", [messages[i]])
        job.catch_up()
    for _ in range(2):
        store.merge(
            builders.make_clean_df(
                spark, [make_line(invoice_date=str(NOON), invoice_no="2")]
            ),
            path,
        )
    assert store.compact(spark, path) == 1
    delete_last_commit(tmp_path / "job")
    deliver(inbox, "invoice_messages", messages)
    job.catch_up()
    assert sorted(rows(spark.read.parquet(path).select("invoice_no"))) == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
    ]


def test_rejected_messages_are_counted_beyond_recent_progress_limit(
    spark, configure, inbox, tmp_path, caplog
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    job_dir = tmp_path / "job"
    job = ingest.message_ingest(
        sources.read_message_stream(spark, str(inbox), maxFilesPerTrigger=1),
        str(job_dir),
    )
    for _ in range(4):
        deliver(inbox, "invoice_messages", [{"received_at": NOON}])
    assert job.catch_up() == {"malformed": 4}
    assert caplog.text.count("left out: {'malformed': 1}") == 4

    delete_last_commit(job_dir)
    deliver(inbox, "invoice_messages", [make_message(NOON, NOON - DAY)])
    query = job.start()
    query.processAllAvailable()
    query.stop()
    counts_df = (
        ingest.read_quarantined_messages(spark, str(job_dir)).groupBy("reason").count()
    )
    assert dict(rows(counts_df)) == {"malformed": 4, "untimely": 1}


def test_sales_are_evicted_from_state_without_new_returns(spark, inbox, tmp_path):
    job = ingest.quick_cancellations(
        sources.read_feed_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    sales = [
        make_feed_line(NOON + week * 7 * DAY, NOON + week * 7 * DAY)
        for week in range(40)
    ]
    deliver(inbox, "invoice_feed", [*sales, make_feed_line(NOON, NOON, quantity=-1)])
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [0, 1, 1]
    assert rows(job.read(spark).select("sale_ts", "return_ts")) == [(NOON, NOON)]


def test_lateness_is_evaluated_per_message_and_reported(spark, inbox, tmp_path):
    job = ingest.message_ingest(
        sources.read_message_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    send = partial(deliver, inbox, "invoice_messages")
    far_future = make_message(NOON, NOON + 400 * DAY, invoice_no="far ahead")
    send([far_future, make_message(NOON, NOON + DAY - SECOND, invoice_no="ahead")])
    assert +job.catch_up() == {"untimely": 1}

    on_time = make_message(NOON, NOON - DAY + SECOND, invoice_no="behind")
    late = make_message(NOON, NOON - DAY, invoice_no="late")
    undated = make_message(NOON, "pending")
    send([on_time, on_time, late, undated, {"received_at": NOON}])
    assert +job.catch_up() == {"untimely": 2, "malformed": 1}

    send(
        [
            on_time,
            make_message(
                NOON + 2 * (DAY - SECOND), NOON + DAY - SECOND, invoice_no="ahead"
            ),
        ]
    )
    job.catch_up()
    assert sorted(rows(job.read(spark).select("invoice_no"))) == [
        ("ahead",),
        ("behind",),
    ]


@pytest.mark.parametrize(
    ("make_job", "state_rows"),
    [
        (reports.hourly_sales, [1, 1]),
        (reports.top_products, [1, 1]),
        (ingest.quick_cancellations, [1, 1, 1 + 2 * ingest.SALTS]),
    ],
)
def test_state_retains_only_latest_week(spark, inbox, tmp_path, make_job, state_rows):
    job = make_job(sources.read_feed_stream(spark, str(inbox)), str(tmp_path / "job"))
    timestamps = [NOON + week * 7 * DAY for week in range(40)]
    deliver(
        inbox,
        "invoice_feed",
        [
            make_feed_line(ts, ts, quantity=quantity)
            for ts in timestamps
            for quantity in (1, -1)
        ],
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert (
        sorted(state.numRowsTotal for state in query.lastProgress.stateOperators)
        == state_rows
    )
    assert job.read(spark).count() == 40


def test_large_replay_is_split_into_more_periods(
    spark, odd_data, configure, monkeypatch
):
    configure({"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER})
    monkeypatch.setattr(replay, "MAX_PARTITION_ROWS", 300)
    feed_df = read_table(spark, odd_data, "invoice_feed")
    period_bounds = []

    def spy_deliver_rows(period_df, inbox_dir):
        period_bounds.extend(
            period_df.selectExpr("min(received_at)", "max(received_at)").first()
        )
        replay.deliver_rows(period_df, inbox_dir)

    result_df = replay.replay(
        feed_df,
        "received_at",
        spy_deliver_rows,
        sources.read_feed_stream,
        reports.hourly_sales,
    )
    assert len(period_bounds) == 2 * 6 and period_bounds == sorted(set(period_bounds))
    assert_matches_sql(
        cast_decimals_to_double(result_df), odd_data, streams.STREAM_HOURLY_SALES_SQL
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_running_job_output_is_readable_after_each_batch(spark, inbox, tmp_path):
    job = reports.country_revenue(
        sources.read_message_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    assert rows(job.read(spark)) == []
    query = job.start()
    try:
        for count in (1, 2):
            deliver(
                inbox,
                "invoice_messages",
                [make_message(NOON, NOON, invoice_no=str(count), country=None)],
            )
            query.processAllAvailable()
            assert rows(job.read(spark)) == [(None, count, count)]
    finally:
        query.stop()


def test_store_from_generated_messages_matches_reference(spark, small_data):
    expected = brute_force.decimals_to_floats(expected_on_time_lines(small_data))
    assert_same_rows(rows(streams.stream_clean_sales(spark, small_data)), expected)


def test_backfilled_store_matches_batch_cleaning(spark, medium_data):
    messages = brute_force.table(medium_data, "invoice_messages")
    on_time = set(expected_on_time_lines(medium_data))
    monthly_totals = defaultdict(Counter)
    for row in brute_force.clean_lines(
        filter(
            None,
            (brute_force.parse_message(message["msg_value"]) for message in messages),
        )
    ):
        monthly_totals[row[10], row[9]].update(
            timely=int(row in on_time),
            other=int(row not in on_time),
            n=row[3],
            sum=row[8],
        )
    expected = brute_force.decimals_to_floats(
        (*month, *totals.values()) for month, totals in monthly_totals.items()
    )
    assert_same_rows(rows(streams.stream_store_backfill(spark, medium_data)), expected)


def test_country_revenue_from_generated_messages_matches_reference(spark, medium_data):
    amounts_by_country = defaultdict(list)
    for row in expected_on_time_lines(medium_data):
        amounts_by_country[row[7]].append(row[8])
    expected = [
        (country, len(amounts), float(sum(amounts)))
        for country, amounts in amounts_by_country.items()
    ]
    assert_same_rows(rows(streams.stream_country_revenue(spark, medium_data)), expected)


def test_csv_ingest_matches_batch_cleaning(spark, medium_data):
    monthly_totals = defaultdict(Counter)
    for row in brute_force.clean_lines(
        record[1:] for record in brute_force.read_export_lines(medium_data)
    ):
        monthly_totals[row[10], row[9]].update(lines=1, units=row[3], revenue=row[8])
    expected = brute_force.decimals_to_floats(
        (*month, *totals.values()) for month, totals in monthly_totals.items()
    )
    assert_same_rows(rows(streams.stream_csv_ingest(spark, medium_data)), expected)


def test_csv_ingest_is_idempotent_on_redelivery_and_retry(spark, inbox, tmp_path):
    job = ingest.csv_ingest(
        sources.read_sales_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    (inbox / "first.csv").write_text(builders.SMALL_EXPORT)
    job.catch_up()
    delete_last_commit(tmp_path / "job")
    (inbox / "second.csv").write_text(builders.SMALL_EXPORT + "1011,MUG,,1,,1,11,\n")
    job.catch_up()
    assert job.read(spark).count() == 10


def test_csv_ingest_loads_file_with_old_modification_time(spark, inbox, tmp_path):
    job = ingest.csv_ingest(
        sources.read_sales_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    for count, year in enumerate([2025, 2020], start=1):
        export_path = inbox / f"{year}.csv"
        export_path.write_text(f"{builders.HEADER_LINE}\n{count},MUG,,1,,1,11,\n")
        os.utime(export_path, (0, datetime(year, 1, 1).timestamp()))
        job.catch_up()
        assert job.read(spark).count() == count


def test_streaming_kpis_match_exact_values_within_tolerance(spark, odd_data):
    _, exact_rows = run_sql(odd_data, streams.EXACT_MONTHLY_KPIS_SQL)
    actual = {row[:4]: row[4:] for row in rows(streams.stream_kpis(spark, odd_data))}
    assert actual == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact_rows
    }


@pytest.fixture
def replay_on_many_partitions(spark, configure, monkeypatch):
    """Return a function that replays records with ``MIN_PARTITION_ROWS=1`` and asserts one state partition per core."""
    n_cores = spark.sparkContext.defaultParallelism

    def run_replay(table_name, records, read_stream, make_job):
        configure({"spark.sql.shuffle.partitions": str(4 * n_cores)})
        monkeypatch.setattr(replay, "MIN_PARTITION_ROWS", 1)

        def assert_partition_count(_spark, job_dir):
            assert (
                sum(
                    entry.isdigit()
                    for entry in os.listdir(f"{job_dir}/checkpoint/state/0")
                )
                == n_cores
            )

        df = spark.createDataFrame(builders.make_arrow_table(table_name, records))
        return replay.replay(
            df,
            "received_at",
            replay.deliver_rows,
            read_stream,
            make_job,
            maintain=assert_partition_count,
        )

    return run_replay


def test_replayed_cancellations_keep_one_state_partition_per_core(
    replay_on_many_partitions,
):
    feed = [
        make_feed_line(NOON, NOON, quantity=quantity)
        for quantity in (*range(1, 500), -3)
    ]
    result_df = replay_on_many_partitions(
        "invoice_feed", feed, sources.read_feed_stream, ingest.quick_cancellations
    )
    assert rows(result_df.select("quantity")) == [(3,)]


def make_csv_export(invoice_numbers):
    return "\n".join(
        [
            builders.HEADER_LINE,
            *(
                f"{number},MUG,RED MUG,1,{NOON},1,7.0,Norvalia"
                for number in invoice_numbers
            ),
        ]
    )


def test_large_exports_are_replayed_across_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "STREAM_TASK_BYTES", 1000)
    exports = builders.make_file_records(
        {
            f"{day}.csv": make_csv_export(range(20 * day, 20 * day + 30))
            for day in range(4)
        }
    )
    original_clean_sales = ingest.clean_sales
    partition_counts = []

    def spy_clean_sales(df):
        partition_counts.append(
            (
                df.rdd.getNumPartitions(),
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
        )
        return original_clean_sales(df)

    monkeypatch.setattr(ingest, "clean_sales", spy_clean_sales)
    totals_df = streams.stream_csv_ingest(
        spark, builders.write_tables(tmp_path, csv_exports=exports)
    )
    assert rows(totals_df) == [(2025, 3, 90, 90, 90.0)]
    assert partition_counts == [(2, 7), (2, 7)]


def test_export_exceeding_max_file_bytes_fails_stream(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "STREAM_TASK_BYTES", 1000)
    (inbox / "large.csv").write_text(make_csv_export(range(30)))
    job = ingest.csv_ingest(
        sources.read_sales_stream(spark, str(inbox), max_file_bytes=100),
        str(tmp_path / "job"),
    )
    with pytest.raises(StreamingQueryException, match="max_file_bytes"):
        job.catch_up()


def test_replayed_country_revenue_keeps_one_state_partition_per_core(
    replay_on_many_partitions,
):
    messages = [
        make_message(NOON, NOON, invoice_no=str(number)) for number in range(500)
    ]
    result_df = replay_on_many_partitions(
        "invoice_messages",
        messages,
        sources.read_message_stream,
        reports.country_revenue,
    )
    assert rows(result_df) == [("Norvalia", 500, 500)]


def test_state_partitions_scale_with_sqrt_of_message_count_on_large_cluster(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "200"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 200)
    monkeypatch.setattr(replay, "MIN_PARTITION_ROWS", 1)
    steps = (replay.deliver_rows, sources.read_message_stream, reports.country_revenue)
    partition_counts = []

    def record_partition_count(_spark, job_dir):
        partition_counts.append(
            sum(
                entry.isdigit() for entry in os.listdir(f"{job_dir}/checkpoint/state/0")
            )
        )

    for count in (16, 64):
        messages = [
            make_message(NOON, NOON, invoice_no=str(number)) for number in range(count)
        ]
        df = spark.createDataFrame(
            builders.make_arrow_table("invoice_messages", messages)
        )
        assert rows(
            replay.replay(df, "received_at", *steps, maintain=record_partition_count)
        ) == [("Norvalia", count, count)]
    assert partition_counts == [16, 32]


def test_table_write_lineage_excludes_state_store(spark, inbox, tmp_path, monkeypatch):
    job = reports.country_revenue(
        sources.read_message_stream(spark, str(inbox)), str(tmp_path / "job")
    )
    original_overwrite = tables._overwrite
    stateful_flags = set()
    scratch_before = set(os.listdir(get_scratch_root(spark)))

    def spy_overwrite(df, *args):
        stateful_flags.add(b"StateStoreRDD" in df.rdd.toDebugString())
        original_overwrite(df, *args)

    monkeypatch.setattr(tables, "_overwrite", spy_overwrite)
    for country in ("Drovenia", None):
        deliver(
            inbox,
            "invoice_messages",
            [make_message(NOON, NOON), make_message(NOON, NOON, country=country)],
        )
        job.catch_up()
    assert_same_rows(
        rows(job.read(spark)), [("Norvalia", 1, 1), ("Drovenia", 1, 1), (None, 1, 1)]
    )
    assert stateful_flags == {False}
    assert set(os.listdir(get_scratch_root(spark))) == scratch_before
