"""Scalability checks for query plans, run on small inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests import builders
from tests.comparing import assert_matches_sql, rows, get_reference_sql
from tillroll import workspace
from tillroll.operators import kpis, ordering, quality
from tillroll.operators.joins import null_safe_join
from tillroll.plans import named_queries
from tillroll.plans.inputs import read_clean_history
from tillroll.sources import store, tables

QUERIES = named_queries()


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Disable small-table optimizations: auto broadcast, partition coalescing and repartitioning on read."""
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    "name", ["top_products_by_revenue", "revenue_by_country", "top_customers"]
)
def test_ranking_uses_two_shuffles_and_no_full_sort(spark, small_data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert "TakeOrderedAndProject" in plan and "GreaterThan(quantity,0)" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Sort |Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_cube",
        "cleaning_funnel",
        "customer_concentration",
        "monthly_product_ranks",
        "quantity_outliers",
    ],
)
def test_history_is_scanned_once(spark, small_data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert plan.count("FileScan") == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_distinct_count_prunes_description_column(spark, small_data, plan_of):
    assert "description" not in plan_of(
        QUERIES["approx_distinct_counts"](spark, small_data)
    )


def test_report_prunes_unused_store_columns(spark, small_data, plan_of, tmp_path):
    stored_df, _ = store.publish(read_clean_history(spark, small_data), str(tmp_path))
    assert "ReadSchema: struct<line_total:decimal(22,2)>" in plan_of(
        kpis.total_revenue(stored_df)
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["top_products_per_country"](spark, small_data))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_filters_do_not_duplicate_message_parsing(spark, small_data, plan_of):
    decoded_df = QUERIES["decode_sales_messages"](spark, small_data).filter(
        "quantity > 0 AND unit_price > 0"
    )
    assert plan_of(decoded_df).count("regexp_replace") == 1


def test_filters_do_not_duplicate_value_parsing(spark, small_data, plan_of):
    assert plan_of(QUERIES["monthly_trend"](spark, small_data)).count("RLIKE") == 1
    csv_df = QUERIES["csv_scan"](spark, small_data)
    assert plan_of(csv_df.filter("quantity > 0 AND unit_price > 0")).count(
        "RLIKE"
    ) == plan_of(csv_df).count("RLIKE")


def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("value").alias("top")), ["key"]
    )
    assert "skew=true" in plan_of(
        joined_df.groupBy("key").agg(expr("count_if(value = top)"))
    )


def test_global_rank_is_contiguous_across_range_partitions_with_ties(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 500, id * 7 % 1000) AS value"
    )
    ranked_df = ordering.with_global_rank(
        df, ordering.ranking_order("value", ["id"]), ["value"]
    )
    assert ranked_df.rdd.getNumPartitions() > 1

    expected, running_total = [], 0
    for rank, (key, value) in enumerate(
        sorted(rows(df), key=lambda row: (-row[1], row[0])), start=1
    ):
        running_total += value
        expected.append((rank, key, running_total))
    assert sorted(rows(ranked_df.select("rank", "id", "running_value"))) == expected


@pytest.mark.parametrize(
    "name",
    [
        "basket_percentiles",
        "customer_rfm",
        "customer_revenue_deciles",
        "product_abc",
        "product_groups",
        "return_matching",
    ],
)
def test_results_match_reference_sql_with_small_partitions(spark, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), odd_data, get_reference_sql(QUERIES[name])
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(5))
    scratch_root = Path(workspace.get_scratch_root(spark))
    paths_before = set(scratch_root.iterdir())
    with workspace.scratch_scope(spark):
        assert workspace.materialize(outer_df).count() == 5
    assert set(scratch_root.iterdir()) == paths_before


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )


def test_cleaning_funnel_reads_input_in_small_splits(spark, tmp_path, monkeypatch):
    history = builders.make_arrow_table(
        "invoice_lines",
        [builders.make_line(invoice_no=str(n % 1500)) for n in range(2000)],
    )
    pq.write_table(history, tmp_path / "invoice_lines.parquet", row_group_size=100)
    original_funnel = quality.cleaning_funnel
    partition_sizes = []

    def spy_funnel(df):
        partition_sizes.extend(
            count for _, count in rows(df.groupBy(spark_partition_id()).count())
        )
        return original_funnel(df)

    monkeypatch.setattr(tables, "SMALL_SPLIT_BYTES", 2048)
    monkeypatch.setattr(quality, "cleaning_funnel", spy_funnel)
    assert rows(QUERIES["cleaning_funnel"](spark, str(tmp_path))) == [
        (2000, 0, 0, 0, 500, 1500)
    ]
    assert max(partition_sizes) <= 400
