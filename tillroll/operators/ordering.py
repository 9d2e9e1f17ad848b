"""Top-k rankings, running totals and exact quantiles that avoid a single-partition sort of the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillroll.schema import REVENUE_TYPE
from tillroll.workspace import materialize


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``measure`` descending, breaking ties by ``keys`` ascending, nulls last."""
    return [desc(measure), *map(asc_nulls_last, keys)]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """Return the top ``k`` rows ordered by ``measure``, or all rows if ``k`` is None."""
    ranked = df.orderBy(*ranking_order(measure, keys))
    return ranked if k is None else ranked.limit(k)


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], measure: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each task writes at most ``k`` rows per group.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(*ranking_order(measure, keys))
    return df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], measures: Sequence[str] = ()
) -> DataFrame:
    """Add a global ``rank``, the row count ``n_rows`` and running totals, using the total ordering ``order_by``.

    Each of the ``measures`` gets a ``running_<measure>`` and a ``total_<measure>`` column. Rows are
    range-partitioned and summed in parallel, with each partition offset by the sum of the preceding
    ones. Only these offsets, one row per shuffle partition, are moved to a single task or broadcast.
    """
    sum_specs = [
        (lit(1), "rank", "n_rows"),
        *((col(name), f"running_{name}", f"total_{name}") for name in measures),
    ]
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partitioned.groupBy("_range").agg(
        *(
            zeroifnull(F.sum(F.sum(value)).over(preceding_window)).alias(running_col)
            for value, running_col, _ in sum_specs
        ),
        *(
            F.sum(F.sum(value)).over(full_window).alias(total_col)
            for value, _, total_col in sum_specs
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        running_col: col(running_col) + F.sum(value).over(running_window)
        for value, running_col, _ in sum_specs
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], n_quantiles: int
) -> DataFrame:
    """Compute exact quantiles, with one row per ``step`` from 1 to ``n_quantiles`` and one column per measure.

    For n input rows, step s holds the k-th smallest value, where k is ``ceil(s * n / n_quantiles)``.
    Measures must be non-null counts or amounts, and each is ranked independently.
    """
    values = df.select(
        *(value.cast(REVENUE_TYPE).alias(name) for name, value in measures.items())
    )
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    # Every measure has n values, so the global running count modulo n gives the position within a measure.
    step_bounds = (
        with_global_rank(histogram, ["measure", "value"], ["count"])
        .withColumn("n", expr(f"total_count div {len(measures)}"))
        .withColumn("below", expr("(running_count - count) % n"))
        .withColumn("first_step", expr(f"below * {n_quantiles} div n + 1"))
        .withColumn("last_step", expr(f"(below + count) * {n_quantiles} div n"))
    )
    return (
        step_bounds.filter("first_step <= last_step")
        .select(
            explode(sequence("first_step", "last_step")).alias("step"),
            "measure",
            "value",
        )
        .groupBy("step")
        .agg(
            *(
                F.max(when(col("measure") == name, col("value"))).alias(name)
                for name in measures
            )
        )
    )
