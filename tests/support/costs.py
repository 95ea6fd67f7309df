"""Measure the cost of a step using Spark stage metrics."""

import uuid


def _run_with_stage_metrics(spark, step):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = step()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def measure_shuffled_rows(spark, step):
    """Run a step and return its result and the number of shuffle records its jobs wrote."""
    result, stages = _run_with_stage_metrics(spark, step)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def measure_rows_read(spark, step):
    """Run a step and return its result and the number of input records its jobs read."""
    result, stages = _run_with_stage_metrics(spark, step)
    return result, sum(stage.inputRecords() for stage in stages)
