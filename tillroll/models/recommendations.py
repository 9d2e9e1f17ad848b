"""Recommend products that a customer has not yet purchased."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit

from tillroll.functions.aggregates import n_lines
from tillroll.functions.calendar import sale_date
from tillroll.operators.baskets import Baskets, build_product_edges
from tillroll.operators.cleaning import drop_missing_stock_codes
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import ranking_order, with_global_rank, top_k_per_group
from tillroll.schema import CUSTOMER_PRODUCT_KEYS
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_for_parallelism,
)

# Scores are summed as fixed-point integers (millionths) so that summation order cannot affect ties.
SCORE_UNIT = 10**6
# The popularity ranking is split into chunks of this size to distribute it across tasks.
PAGE_LENGTH = 1000
# Skew threshold: customers with more stock codes than this are scored across multiple tasks.
CODES_PER_TASK = 10_000
# Maximum number of rules to broadcast. Only rules for the products with the most buyers qualify.
MAX_BROADCAST_RULES = 100_000


def product_recommendations(
    sales: DataFrame,
    cutoff: date,
    k: int = 10,
    min_baskets: int = 3,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each customer, based on sales before the cutoff.

    An association rule gives the confidence that a basket with one product also contains another.
    Each purchased product contributes to candidate scores through its rules, weighted by purchase
    frequency. A product's confidences sum to its mean basket size, so few rules reach
    ``min_confidence`` and the cost scales with purchases rather than customers times products.
    Remaining slots are filled with other products in order of buyer count, with negative scores.
    """
    purchases = materialize(
        drop_missing_stock_codes(sales)
        .filter(sale_date() < lit(cutoff))
        .select("invoice_no", *CUSTOMER_PRODUCT_KEYS)
        .distinct()
    )
    purchase_counts = materialize(
        purchases.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(n_lines())
    )
    rules = build_product_edges(Baskets.of(purchases), min_baskets).filter(
        expr("shared / n_baskets") >= min_confidence
    )
    rule_recs = materialize(_recommend_by_rules(purchase_counts, rules, k))
    fallback_recs = null_safe_join(
        _recommend_popular_fallbacks(purchase_counts, rule_recs, k),
        rule_recs.select(*CUSTOMER_PRODUCT_KEYS),
        CUSTOMER_PRODUCT_KEYS,
        "left_anti",
    )
    return _select_top_candidates(rule_recs.drop("rank").unionByName(fallback_recs), k)


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(candidates, ["customer_id"], "score", ["stock_code"], k)
    return ranked.select("customer_id", "rank", "stock_code", "score")


def _recommend_by_rules(
    purchase_counts: DataFrame, rules: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products by association rule score.

    Each purchase is shuffled by customer with its product's rules packed into the same row; rules for
    popular products are broadcast instead. Scores are then computed, aggregated and ranked within the
    partition, and are shuffled only for the few skewed customers with very many products. Rules refer
    to products by an integer index in stock code order, which is smaller and preserves tie-breaking.
    """
    ranked = with_global_rank(
        purchase_counts.groupBy("stock_code").agg(count("*").alias("buyers")),
        ["stock_code"],
    )
    product_index = materialize(
        ranked.selectExpr("stock_code", "buyers", "int(rank) AS number")
    )
    product_rules, metrics = materialize_with_metrics(
        _group_rules_by_product(product_index, rules),
        n_votes=expr("zeroifnull(sum(buyers * size(ballot.number)))"),
    )
    is_popular = col("buyers") > metrics["n_votes"] / MAX_BROADCAST_RULES
    broadcast_rules = broadcast(
        product_rules.filter(is_popular).selectExpr("stock_code", "ballot AS at_hand")
    )
    skewed_customers = materialize(
        purchase_counts.groupBy("customer_id")
        .count()
        .filter(col("count") > CODES_PER_TASK)
        .drop("count")
    )
    regular, skewed = (
        null_safe_join(purchase_counts, skewed_customers, ["customer_id"], how)
        for how in ("left_anti", "left_semi")
    )
    partitioned = repartition_for_parallelism(
        null_safe_join(
            regular, product_rules.filter(~is_popular), ["stock_code"], "left"
        ),
        "customer_id",
    )
    regular_with_rules = null_safe_join(
        partitioned, broadcast_rules, ["stock_code"], "left"
    ).withColumn("ballot", coalesce("ballot", "at_hand"))
    skewed_with_rules = null_safe_join(
        repartition_for_parallelism(skewed, *CUSTOMER_PRODUCT_KEYS),
        product_rules,
        ["stock_code"],
    )
    top_candidates = [
        top_k_per_group(_score_candidates(df), ["customer_id"], "score", ["number"], k)
        for df in (regular_with_rules, skewed_with_rules)
    ]
    return null_safe_join(
        top_candidates[0].union(top_candidates[1]), product_index, ["number"]
    ).select("customer_id", "rank", "stock_code", "score")


def _group_rules_by_product(product_index: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` and packed rules (``ballot``), including a self-reference with ``shared = 0``."""
    return (
        null_safe_join(
            rules,
            product_index.selectExpr("stock_code AS partner", "number"),
            ["partner"],
        )
        .unionByName(
            product_index.withColumn("shared", lit(0)), allowMissingColumns=True
        )
        .groupBy("stock_code")
        .agg(
            F.max("buyers"),
            F.max("n_baskets"),
            expr("sort_array(collect_list(struct(shared, number)))"),
        )
        .toDF("stock_code", "buyers", "n_baskets", "rules")
        .selectExpr(
            "stock_code",
            "buyers",
            "struct(n_baskets, rules.number, rules.shared) AS ballot",
        )
    )


def _score_candidates(purchases: DataFrame) -> DataFrame:
    """Compute a ``score`` per customer and candidate product ``number``, excluding products already purchased."""
    return (
        purchases.select("customer_id", "n_lines", "ballot.*")
        .selectExpr("*", "posexplode_outer(number) AS (place, partner)")
        .selectExpr(
            "customer_id",
            "partner AS number",
            "n_lines",
            "n_baskets",
            "shared[place] AS shared",
        )
        .groupBy("customer_id", "number")
        .agg(
            expr(
                f"sum(ceil(log1p(n_lines) * (shared / n_baskets) * {SCORE_UNIT})) / {SCORE_UNIT} AS score"
            ),
            expr("bool_or(shared = 0) AS is_owned"),
        )
        .filter("NOT is_owned")
    )


def _recommend_popular_fallbacks(
    purchase_counts: DataFrame, rule_recs: DataFrame, k: int
) -> DataFrame:
    """Return popular unpurchased products for customers with fewer than ``k`` rule-based recommendations.

    For a customer who bought n products, the top n + ``k`` contain at least ``k`` unpurchased ones.
    """
    buyer_counts = purchase_counts.groupBy("stock_code").agg(count("*").alias("buyers"))
    popularity_ranking = with_global_rank(
        buyer_counts, ranking_order("buyers", ["stock_code"])
    )
    covered_customers = rule_recs.filter(col("rank") == k).select("customer_id")
    candidate_ranks = (
        purchase_counts.groupBy("customer_id")
        .agg((count("*") + k).alias("depth"))
        .join(covered_customers, "customer_id", "left_anti")
        .selectExpr(
            "customer_id", "depth", f"explode(sequence(1, depth, {PAGE_LENGTH})) AS top"
        )
        .repartition("customer_id", "top")
        .selectExpr(
            "customer_id",
            f"explode(sequence(top, least(top + {PAGE_LENGTH - 1}, depth))) AS place",
        )
    )
    candidates = null_safe_join(
        candidate_ranks,
        popularity_ranking.selectExpr("rank AS place", "stock_code"),
        ["place"],
    )
    return null_safe_join(
        candidates, purchase_counts, CUSTOMER_PRODUCT_KEYS, "left_anti"
    ).selectExpr(*CUSTOMER_PRODUCT_KEYS, "-log1p(place) AS score")
