"""Collect input and shuffle metrics from Spark's status store."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def costs_of(spark):
    """Yield a counter that is populated on exit with the block's input and shuffle write metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        any_status = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = jvm_context.statusStore().stageList(
            any_status, False, False, no_quantiles, any_status
        )
        stage_iterator = stages.iterator()
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics["rows_read"] += stage.inputRecords()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
