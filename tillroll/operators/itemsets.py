"""Frequent itemset mining: sets of products that are often bought in the same order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    size,
    sort_array,
)

from tillroll.operators.baskets import Baskets
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import materialize_with_metrics


def frequent_itemsets(
    sales: DataFrame, min_share: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """Find all itemsets of two or more stock codes whose support reaches both ``min_share`` and ``min_baskets``.

    Itemsets grow by one item per iteration, in stock code order. A basket is represented only by
    its frequent itemsets, each with the suffix of items that could still extend it. Counting is a
    plain aggregation, so unlike FP-growth, no task has to hold all baskets of a popular item.
    """
    baskets = Baskets.of(sales)
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_share)) * baskets.n_baskets)
    )
    frequent_products = baskets.products.filter(
        col("n_baskets") >= min_support_count
    ).select("stock_code")
    # There are at most (mean basket size / min_share) frequent products, which bounds even the largest basket.
    transactions = (
        null_safe_join(baskets.items, frequent_products, ["stock_code"], "left_semi")
        .groupBy("invoice_no")
        .agg(sort_array(collect_list("stock_code")).alias("later"))
        .selectExpr("CAST(array() AS array<string>) AS codes", "later")
    )

    levels = []
    previous = None
    occurrences = _extend_itemsets(transactions).persist()
    while True:
        extensions, metrics = materialize_with_metrics(
            _find_frequent_extensions(occurrences, min_support_count),
            n_open=count_if(size("next") > 1),
        )
        levels.append(extensions)
        if previous is not None:
            previous.unpersist()
        if not metrics["n_open"]:
            break
        previous = occurrences
        occurrences = _extend_itemsets(
            _prune_infrequent_items(occurrences, extensions)
        ).persist()
    occurrences.unpersist()

    return (
        reduce(DataFrame.unionByName, levels)
        .selectExpr("codes", "inline(next)")
        .selectExpr(
            "concat_ws('|', codes, code) AS stock_codes",
            "size(codes) + 1 AS n_items",
            "n_baskets",
        )
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by each suffix item except the last, keeping the items after it as the new suffix."""
    exploded = occurrences.selectExpr(
        "*", "posexplode(slice(later, 1, size(later) - 1)) AS (place, code)"
    )
    return exploded.selectExpr(
        "array_append(codes, code) AS codes",
        "slice(later, place + 2, size(later)) AS later",
    )


def _find_frequent_extensions(
    occurrences: DataFrame, min_support_count: int
) -> DataFrame:
    """Collect each itemset's frequent one-item extensions and their support counts into ``next``."""
    return (
        occurrences.selectExpr("codes", "explode(later) AS code")
        .groupBy("codes", "code")
        .agg(count("*").alias("n_baskets"))
        .filter(col("n_baskets") >= min_support_count)
        .groupBy("codes")
        .agg(expr("collect_list(struct(code, n_baskets)) AS next"))
    )


def _prune_infrequent_items(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune each suffix to frequent extensions, dropping rows with fewer than the two needed to grow further."""
    return (
        null_safe_join(
            occurrences,
            extensions.filter("size(next) > 1").selectExpr(
                "codes", "next.code AS next"
            ),
            ["codes"],
        )
        .selectExpr("codes", "array_intersect(later, next) AS later")
        .filter("size(later) > 1")
    )
