"""Market basket analysis. A basket is one customer's purchases in one store on one date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from starmart.operators.itemsets import SUPPORT, Baskets, item_columns
from starmart.operators.joins import lookup_join
from starmart.runtime import union_all


def _build_baskets(sales: DataFrame) -> Baskets:
    return Baskets(sales, ["customer_id", "store_id", "sale_date"], "product_id")


def find_product_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _build_baskets(sales)
    ((_, pairs),) = baskets.frequent_sets(min_baskets, max_size=2)
    pairs = pairs.toDF("product_a", "product_b", "pair_baskets")
    for side in "ab":
        support = baskets.item_support().toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, support, f"product_{side}")
    confidence_a_to_b = col("pair_baskets") / col("baskets_a")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        confidence_a_to_b.alias("confidence_a_to_b"),
        (col("pair_baskets") / col("baskets_b")).alias("confidence_b_to_a"),
        (confidence_a_to_b * baskets.count / col("baskets_b")).alias("lift"),
    )


def find_product_bundles(
    sales: DataFrame, min_baskets: int = 3, max_size: int = 5
) -> DataFrame:
    """Return itemsets of 3 to ``max_size`` products found in at least ``min_baskets`` baskets."""
    return union_all(
        itemsets.select(
            concat_ws(",", *item_columns(size)).alias("product_ids"),
            lit(size).alias("set_size"),
            col(SUPPORT).alias("basket_count"),
        )
        for size, itemsets in _build_baskets(sales).frequent_sets(min_baskets, max_size)
        if size >= 3
    )
