"""Named queries for market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, itemsets
from tillroll.plans.inputs import HISTORY_CTES_SQL, read_valid_history

_PAIRS = f"""{HISTORY_CTES_SQL},
items AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM items),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, a.n AS n_a, b.n AS n_b, count(*) AS shared
    FROM counted AS a JOIN counted AS b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY ALL)"""


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for product pairs that co-occur in at least five baskets."""
    return baskets.product_pair_rules(read_valid_history(spark, data_dir))


PRODUCT_PAIR_RULES_SQL = f"""{_PAIRS}
SELECT code_a, code_b, shared AS n_baskets, shared / n_a AS confidence_ab, shared / n_b AS confidence_ba,
       (shared / n_a) / (n_b / (SELECT count(DISTINCT invoice_no) FROM items)) AS lift
FROM pairs WHERE code_a < code_b AND shared >= 5"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, using strong co-purchase links as edges."""
    return baskets.product_groups(read_valid_history(spark, data_dir))


PRODUCT_GROUPS_SQL = f"""{_PAIRS},
links AS MATERIALIZED (SELECT code_a, code_b FROM pairs WHERE shared >= 3 AND 5 * shared >= n_a + n_b - shared),
reach AS (
    SELECT DISTINCT stock_code, stock_code AS reached FROM items
    UNION
    SELECT stock_code, code_b FROM reach JOIN links ON code_a = reached)
SELECT stock_code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph to identify anchor products."""
    return baskets.product_centrality(read_valid_history(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets with at least 0.5% support as candidates for product bundles."""
    return itemsets.frequent_itemsets(read_valid_history(spark, data_dir))
