"""Infer product categories, which the source data lacks, from descriptions and basket co-occurrence.

Words are related if they describe products that are bought together more often than expected by
chance. This separates words such as "ladle" and "whisk" from generic ones such as colours and sizes.
The communities of this word graph become the categories, and each product is assigned one by a
weighted vote of its own words and those of co-purchased products. The vocabulary is not capped, and
all computation runs in Spark.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
)

from tillroll.functions.aggregates import n_lines, revenue, units
from tillroll.functions.money import percentage
from tillroll.models.communities import PLACES, find_communities
from tillroll.operators.baskets import Baskets, build_product_edges
from tillroll.operators.cleaning import drop_missing_stock_codes
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import top_k_per_group
from tillroll.operators.products import select_primary_labels
from tillroll.schema import PRODUCT_KEYS
from tillroll.workspace import materialize

WORD = r"[\p{L}\p{M}]{3,}"
LABEL_WORDS = 4
# Minimum shared basket count and basket overlap ratio for two products to count as co-purchased.
MIN_BASKETS = 2
MIN_OVERLAP = 0.05


def categorise_products(clean: DataFrame) -> DataFrame:
    """Return each stock code with its main description, ``category``, units and revenue.

    Categories are named after their most distinctive words, and the number of categories is inferred.
    The category is null if neither the product nor its co-purchased products have distinctive words.
    """
    product_sales = materialize(
        clean.groupBy(*PRODUCT_KEYS).agg(n_lines(), units(), revenue())
    )
    labels = select_primary_labels(drop_missing_stock_codes(product_sales)).select(
        "stock_code", "main_description"
    )
    words = materialize(_extract_shared_words(labels))
    context = materialize(_compute_context_word_shares(clean, words))
    word_categories = materialize(_assign_word_categories(words, context))
    assignments = (
        null_safe_join(
            context.unionByName(words.withColumn("weight", lit(1.0))),
            word_categories,
            ["word"],
        )
        .groupBy("stock_code", "category")
        .agg(expr(f"round(sum(weight * loyalty), {PLACES}) AS votes"))
        .groupBy("stock_code")
        .agg(expr("max(struct(votes, category)).category AS category"))
    )
    totals = product_sales.groupBy("stock_code").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    enriched = totals.join(labels, "stock_code", "left").join(
        assignments, "stock_code", "left"
    )
    return enriched.select(
        "stock_code", "main_description", "category", "units", "revenue"
    )


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Aggregate products by category, including each category's top product and share of total revenue."""
    categories = products.groupBy("category").agg(
        count("stock_code").alias("n_products"),
        expr("max(struct(revenue, main_description)).main_description AS top_product"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    with_total = categories.withColumn(
        "total", F.sum("revenue").over(Window.partitionBy())
    )
    return with_total.withColumn(
        "share_pct", percentage(col("revenue"), col("total"))
    ).drop("total")


def _extract_shared_words(labels: DataFrame) -> DataFrame:
    """Tokenise main descriptions, keeping words that occur for more than one stock code."""
    tokens = regexp_extract_all(lower("main_description"), lit(WORD), 0)
    words = labels.select("stock_code", explode(array_distinct(tokens)).alias("word"))
    return null_safe_join(
        words, words.groupBy("word").count().filter("count > 1"), ["word"], "left_semi"
    )


def _compute_context_word_shares(clean: DataFrame, words: DataFrame) -> DataFrame:
    """For each stock code and word, compute the overlap-weighted share of co-purchased products with that word."""
    edges = build_product_edges(Baskets.of(clean), MIN_BASKETS, MIN_OVERLAP)
    neighbours = materialize(edges.select("stock_code", "partner", "overlap"))
    totals = neighbours.groupBy("stock_code").agg(F.sum("overlap").alias("total"))
    return (
        null_safe_join(
            neighbours, words.withColumnRenamed("stock_code", "partner"), ["partner"]
        )
        .groupBy("stock_code", "word")
        .agg(F.sum("overlap").alias("overlap"))
        .join(totals, "stock_code")
        .selectExpr("stock_code", "word", "overlap / total AS weight")
    )


def _assign_word_categories(words: DataFrame, context: DataFrame) -> DataFrame:
    """Return each distinctive ``word`` with its ``category`` and ``loyalty``. Word hashes serve as node ids."""
    cooccurrences = null_safe_join(
        words, context.withColumnRenamed("word", "other"), ["stock_code"]
    ).selectExpr("xxhash64(word) AS word", "xxhash64(other) AS other", "weight")
    # Aggregate each unordered pair once, then emit both directions. Self-loops count twice.
    symmetric_edges = (
        cooccurrences.groupBy(
            least("word", "other").alias("low"), greatest("word", "other").alias("high")
        )
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("*", "explode(IF(low = high, array(low), array(low, high))) AS a")
        .selectExpr(
            "a",
            "IF(a = low, high, low) AS b",
            "IF(low = high, 2, 1) * weight AS weight",
        )
    )
    members = find_communities(materialize(symmetric_edges))
    word_communities = materialize(
        members.join(
            words.selectExpr("word", "xxhash64(word) AS node").distinct(), "node"
        )
    )

    # Favour words that are frequent within the category and, more importantly, rare outside it.
    scored = word_communities.withColumn(
        "merit", expr("round(mass * pow(loyalty, 3), 6)")
    )
    category_names = (
        top_k_per_group(scored, ["community"], "merit", ["word"], LABEL_WORDS)
        .groupBy("community")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(rank, word))).word, ' / ') AS category"
            )
        )
    )
    return null_safe_join(word_communities, category_names, ["community"]).select(
        "word", "category", "loyalty"
    )
