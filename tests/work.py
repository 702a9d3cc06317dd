"""Spark shuffle metrics for job scalability tests."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records it writes."""
    prior_stages = _get_shuffle_records_by_stage()
    action()
    return sum(
        count
        for stage_id, count in _get_shuffle_records_by_stage().items()
        if stage_id not in prior_stages
    )


def _get_shuffle_records_by_stage() -> dict[int, int]:
    sc = SparkSession.active().sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    jvm_stages = (
        sc._jsc.sc().statusStore().stageList(None, False, False, empty_quantiles, None)
    )
    stages = (jvm_stages.apply(index) for index in range(jvm_stages.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}
