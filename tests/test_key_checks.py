"""Key validation must not reshuffle a batch to join parent tables too large to broadcast."""

from starmart.operators import keys
from tests.frames import collect_sorted_rows
from tests.work import count_shuffled_rows


def test_batch_is_shuffled_once_regardless_of_parent_table_count(spark, as_if_large):
    batch_df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 10, 0) AS a", "id % 20 AS b"
    )
    parent_dfs = {"a": spark.range(9).toDF("a"), "b": spark.range(18).toDF("b")}

    def assert_violation_counts():
        counts_df = keys.count_violations(batch_df, "id", spark.range(5), parent_dfs)
        assert collect_sorted_rows(counts_df) == [(20_000, 0, 0, 5, 3000)]

    assert count_shuffled_rows(assert_violation_counts) < 1.5 * 20_000
