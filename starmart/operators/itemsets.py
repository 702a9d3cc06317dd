"""Frequent itemset mining with exact support counts, for baskets of any size.

As in Apriori, itemsets grow one item at a time: two frequent itemsets in a basket that differ only
in their last item form a candidate. In a basket of ordinary size, the number of pairs is bounded.

Oversized baskets use prefix filtering. Each itemset is excluded from candidate generation in its
``min_support - 1`` largest baskets. Two itemsets that share ``min_support`` baskets are still
paired in the smallest of them, and the excluded baskets are then checked only for the resulting
candidates. The cost of a single huge basket is therefore linear in its size, and counts stay exact.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starmart.operators.cleaning import drop_null_rows
from starmart.operators.joins import lookup_join
from starmart.runtime import spool, union_all

SUPPORT = "support"


def item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's items, in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


class Baskets:
    """The distinct items in each basket. Rows with a null basket key or item are dropped.

    Attributes:
        count: The number of baskets.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        ordinary_size: int = 100,
    ):
        self._basket = list(basket_cols)
        self._ordinary_size = ordinary_size
        basket_items = drop_null_rows(rows, *basket_cols, item_col).select(
            *basket_cols, col(item_col).alias("item_1")
        )
        self._members = spool(basket_items.distinct())
        basket_sizes = self._members.groupBy(*basket_cols).agg(count("*").alias("size"))
        is_oversized = col("size") > ordinary_size
        self.count, oversized_count = basket_sizes.agg(
            count("*"), count_if(is_oversized)
        ).first()
        self._oversized = (
            spool(basket_sizes.filter(is_oversized)) if oversized_count else None
        )

    def item_support(self) -> DataFrame:
        """Count the baskets that contain each item (``item_1``)."""
        return _find_frequent_itemsets(self._members, 1, 1)

    def frequent_sets(
        self, min_support: int, max_size: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield each size from 2 to ``max_size`` and its itemsets with ``support >= min_support``."""
        occurrences = self._members
        frequent_df = spool(_find_frequent_itemsets(occurrences, 1, min_support))
        for size in range(2, max_size + 1):
            frequent_occurrences = spool(
                occurrences.join(frequent_df, item_columns(size - 1), "left_semi")
            )
            occurrences = self._grow(
                frequent_occurrences, frequent_df, size, min_support
            )
            frequent_df = spool(_find_frequent_itemsets(occurrences, size, min_support))
            yield size, frequent_df

    def _grow(
        self,
        occurrences: DataFrame,
        frequent_df: DataFrame,
        size: int,
        min_support: int,
    ) -> DataFrame:
        """Generate occurrences of itemsets one item larger, complete for every frequent itemset."""
        if self._oversized is None:
            return spool(
                _prune_candidates(
                    self._pair_up(occurrences, occurrences, size), frequent_df, size
                )
            )
        item_cols = item_columns(size - 1)
        basket_cols = self._basket
        ordinary_df = occurrences.join(self._oversized, basket_cols, "left_anti")
        oversized_df = occurrences.join(self._oversized, basket_cols)
        size_window = Window.partitionBy(*item_cols).orderBy(desc("size"), *basket_cols)
        excluded_df = spool(
            oversized_df.withColumn("place", row_number().over(size_window))
            .filter(col("place") < min_support)
            .select(*basket_cols, *item_cols)
        )
        remaining_df = oversized_df.join(
            excluded_df, [*basket_cols, *item_cols], "left_anti"
        )
        pair_dfs = [
            self._pair_up(ordinary_df, ordinary_df, size),
            self._pair_up_in_tiles(remaining_df, size),
        ]
        candidates = spool(_prune_candidates(union_all(pair_dfs), frequent_df, size))
        return candidates.unionByName(
            self._look_up(candidates, excluded_df, oversized_df, size)
        )

    def _look_up(
        self,
        candidates: DataFrame,
        excluded_df: DataFrame,
        oversized_df: DataFrame,
        size: int,
    ) -> DataFrame:
        """Find occurrences of ``candidates`` in the baskets excluded for either parent itemset."""
        first_parent_cols = item_columns(size - 1)
        parent_col_lists = (
            first_parent_cols,
            [*first_parent_cols[:-1], f"item_{size}"],
        )

        def select_as_parent(rows: DataFrame, cols: list[str]) -> DataFrame:
            return rows.select(*self._basket, *first_parent_cols).toDF(
                *self._basket, *cols
            )

        itemsets = candidates.select(*item_columns(size)).distinct()
        matches = union_all(
            itemsets.join(select_as_parent(excluded_df, cols), cols)
            for cols in parent_col_lists
        )
        for cols in parent_col_lists:
            matches = matches.join(
                select_as_parent(oversized_df, cols),
                [*self._basket, *cols],
                "left_semi",
            )
        return matches.distinct()

    def _pair_up(
        self, left: DataFrame, right: DataFrame, size: int, also_on: Sequence[str] = ()
    ) -> DataFrame:
        *prefix_cols, last_col, new_col = item_columns(size)
        return (
            left.join(
                right.withColumnRenamed(last_col, new_col),
                [*self._basket, *prefix_cols, *also_on],
            )
            .filter(col(last_col) < col(new_col))
            .select(*self._basket, *item_columns(size))
        )

    def _pair_up_in_tiles(self, occurrences: DataFrame, size: int) -> DataFrame:
        """Run `_pair_up` with baskets salted into ordinary-sized buckets to spread the load."""
        *prefix_cols, last_col = item_columns(size - 1)
        group_cols = [*self._basket, *prefix_cols]
        salt_count = ceil(count("*") / self._ordinary_size).alias("tiles")
        with_salt_count = lookup_join(
            occurrences,
            occurrences.groupBy(*group_cols).agg(salt_count),
            group_cols,
            "inner",
        )
        replicated_df = with_salt_count.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        salted_df = with_salt_count.withColumn(
            "tile", pmod(xxhash64(last_col), "tiles")
        )
        return self._pair_up(
            replicated_df, salted_df.hint("merge"), size, also_on=["tile"]
        )


def _prune_candidates(
    candidates: DataFrame, frequent_df: DataFrame, size: int
) -> DataFrame:
    """Drop candidates with an infrequent subset. Both parent itemsets are known to be frequent."""
    item_cols = item_columns(size)
    for omitted_col in item_cols[:-2]:
        subset_cols = [name for name in item_cols if name != omitted_col]
        candidates = candidates.join(
            frequent_df.toDF(*subset_cols, SUPPORT), subset_cols, "left_semi"
        )
    return candidates


def _find_frequent_itemsets(
    occurrences: DataFrame, size: int, min_support: int
) -> DataFrame:
    support_df = occurrences.groupBy(*item_columns(size)).agg(count("*").alias(SUPPORT))
    return support_df.filter(col(SUPPORT) >= min_support)
