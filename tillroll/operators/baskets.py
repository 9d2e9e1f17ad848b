"""Market basket analysis. A basket is the set of stock codes on one invoice."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from tillroll.operators import graph
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import top_k_per_group
from tillroll.operators.pairs import (
    TILE_SIZE,
    find_oversized_groups,
    count_shared_groups,
)
from tillroll.workspace import materialize

# Prefix filtering only pays off when oversized baskets account for more than this fraction of the work.
MAX_OVERSIZED_SHARE = 0.5


@dataclass(frozen=True)
class Baskets:
    """Basket data, materialized once for analyses that read it several times."""

    # One row per invoice_no and stock_code.
    items: DataFrame
    # One row per stock_code, with a compact numeric ``product`` ID and its ``n_baskets``.
    products: DataFrame
    # The ``group`` and ``group_size`` of the baskets with more than ``tile_size`` codes.
    oversized: DataFrame
    tile_size: int
    n_baskets: int
    # The fraction of all pairwise co-occurrences that come from oversized baskets.
    oversized_share: float

    @classmethod
    def of(cls, sales: DataFrame, tile_size: int = TILE_SIZE) -> "Baskets":
        items = materialize(
            sales.select("invoice_no", "stock_code").dropna().distinct()
        )
        products = items.groupBy("stock_code").agg(count("*").alias("n_baskets"))
        products_with_ids = materialize(
            products.withColumn("product", monotonically_increasing_id())
        )
        basket_sizes = items.groupBy(col("invoice_no").alias("group")).agg(
            count("*").alias("group_size")
        )
        observation = Observation()
        is_oversized = col("group_size") > tile_size
        n_pairs = F.pow("group_size", 2)
        oversized_share = zeroifnull(
            F.sum(when(is_oversized, n_pairs)) / F.sum(n_pairs)
        )
        observed = basket_sizes.observe(
            observation,
            count("*").alias("n_baskets"),
            oversized_share.alias("oversized_share"),
        )
        return cls(
            items,
            products_with_ids,
            materialize(observed.filter(is_oversized)),
            tile_size,
            **observation.get,
        )

    def members(self, min_baskets: int) -> DataFrame:
        """Return the basket memberships of products that appear in at least ``min_baskets`` baskets.

        ``group`` is the basket, ``member`` is the product ID and ``size`` is the product's basket count.
        """
        frequent_products = self.products.filter(col("n_baskets") >= min_baskets)
        frequent_items = null_safe_join(self.items, frequent_products, ["stock_code"])
        return frequent_items.selectExpr(
            "invoice_no AS group", "product AS member", "n_baskets AS size"
        )


def count_co_purchases(
    baskets: Baskets, min_baskets: int, min_overlap: float = 0
) -> DataFrame:
    """Return the exact ``shared`` basket count of product pairs ``a < b`` that reach ``min_baskets``.

    Prefix filtering, with baskets ordered by size, avoids expanding very large baskets into pairs.
    Each product skips up to ``min_baskets - 1`` of its largest oversized baskets. A pair that
    reaches the threshold still co-occurs in a basket that neither product skipped, so it becomes
    a candidate. The skipped baskets are then looked up for the candidates only.

    Pairs with a Jaccard similarity below ``min_overlap`` may be omitted.
    """
    members = baskets.members(min_baskets)
    oversized = baskets.oversized
    tile_size = baskets.tile_size
    if baskets.oversized_share <= MAX_OVERSIZED_SHARE or min_baskets == 1:
        return count_shared_groups(
            members, oversized, tile_size, min_baskets, min_overlap
        )

    oversized_members = materialize(null_safe_join(members, oversized, ["group"]))
    largest_baskets = top_k_per_group(
        oversized_members, ["member"], "group_size", ["group"], min_baskets - 1
    )
    skipped = materialize(largest_baskets.select("group", "member"))
    remaining = null_safe_join(members, skipped, ["group", "member"], "left_anti")
    candidates = count_shared_groups(
        remaining, materialize(find_oversized_groups(remaining, tile_size)), tile_size
    )
    return (
        candidates.unionByName(
            _recover_skipped_co_occurrences(
                candidates, skipped, oversized_members, min_baskets
            )
        )
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_baskets)
    )


def build_product_edges(
    baskets: Baskets, min_baskets: int, min_overlap: float = 0
) -> DataFrame:
    """Return ``stock_code`` to ``partner`` edges, in both directions, for pairs that reach ``min_baskets``.

    ``n_baskets`` counts the baskets containing ``stock_code`` and ``shared`` those containing both
    products. ``overlap`` is their Jaccard similarity, which is at least ``min_overlap``.
    """
    pair_counts = count_co_purchases(baskets, min_baskets, min_overlap)
    pairs = _with_pair_stats(pair_counts, baskets).filter(col("overlap") >= min_overlap)
    edges = pairs.selectExpr(
        "stack(2, about_a, about_b, about_b, about_a) AS (own, other)",
        "shared",
        "overlap",
    )
    return edges.selectExpr(
        "own.stock_code",
        "other.stock_code AS partner",
        "own.n_baskets",
        "shared",
        "overlap",
    )


def product_pair_rules(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence in both directions and lift for product pairs that reach ``min_baskets``."""
    baskets = Baskets.of(sales)
    pairs = _with_pair_stats(count_co_purchases(baskets, min_baskets), baskets)
    return pairs.selectExpr(
        "least(about_a, about_b) AS x", "greatest(about_a, about_b) AS y", "shared"
    ).selectExpr(
        "x.stock_code AS code_a",
        "y.stock_code AS code_b",
        "shared AS n_baskets",
        "shared / x.n_baskets AS confidence_ab",
        "shared / y.n_baskets AS confidence_ba",
        f"(shared / x.n_baskets) / (y.n_baskets / {baskets.n_baskets}) AS lift",
    )


def product_groups(
    sales: DataFrame, min_baskets: int = 3, min_overlap: float = 0.2
) -> DataFrame:
    """Group products into connected components, each labelled with its smallest stock code.

    Two products are connected if they share at least ``min_baskets`` baskets and have a Jaccard
    similarity of at least ``min_overlap``. An isolated product forms its own group.
    """
    baskets = Baskets.of(sales)
    edges = _with_pair_stats(count_co_purchases(baskets, min_baskets), baskets).filter(
        col("overlap") >= min_overlap
    )
    components = graph.connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "product"
    )
    products = baskets.products.join(components, "product", "left").selectExpr(
        "stock_code", "coalesce(component, product) AS component"
    )
    groups = products.groupBy("component").agg(
        F.min("stock_code").alias("group_code"), count("*").alias("group_size")
    )
    return null_safe_join(products, groups, ["component"]).drop("component")


def product_centrality(
    sales: DataFrame, min_baskets: int = 5, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared basket count."""
    baskets = Baskets.of(sales)
    ranks = graph.pagerank(
        count_co_purchases(baskets, min_baskets).withColumnRenamed("shared", "weight"),
        damping,
    )
    return ranks.join(baskets.products, col("node") == col("product")).select(
        "stock_code", "n_links", "score"
    )


def _recover_skipped_co_occurrences(
    candidates: DataFrame,
    skipped: DataFrame,
    oversized_members: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return one row per candidate pair and shared basket that either product skipped in prefix filtering."""
    # At most min_baskets - 1 baskets per product.
    skipped_by_product = materialize(
        skipped.groupBy("member").agg(collect_list("group").alias("aside"))
    )
    probes = candidates
    for side in ("a", "b"):
        probes = null_safe_join(
            probes, skipped_by_product.toDF(side, f"aside_{side}"), [side], "left"
        )
    probes = (
        probes.withColumn(
            "aside",
            expr("array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"),
        )
        .filter(col("shared") + size("aside") >= min_baskets)
        .select("a", "b", explode("aside").alias("group"))
    )
    for side in ("a", "b"):
        probes = null_safe_join(
            probes,
            oversized_members.selectExpr("group", f"member AS {side}"),
            ["group", side],
            "left_semi",
        )
    return probes.selectExpr("a", "b", "1L AS shared")


def _with_pair_stats(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    """Add ``about_a`` and ``about_b`` (structs of stock code and basket count) and ``overlap`` (Jaccard similarity)."""
    for side in ("a", "b"):
        stats = baskets.products.selectExpr(
            f"product AS {side}", f"struct(stock_code, n_baskets) AS about_{side}"
        )
        pairs = null_safe_join(pairs, stats, [side])
    return pairs.withColumn(
        "overlap", expr("shared / (about_a.n_baskets + about_b.n_baskets - shared)")
    )
