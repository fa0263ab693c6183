"""Collect input, output and shuffle metrics for the Spark jobs run by a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

METRIC_NAMES = (
    *("inputBytes", "inputRecords", "outputBytes", "outputRecords"),
    *("shuffleWriteBytes", "shuffleWriteRecords"),
)


@contextmanager
def measured(spark):
    """Yield a counter that holds the totals for ``METRIC_NAMES`` after the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session Spark evicts skipped stages immediately. They did no work, so ignore them.
    for stage_id in filter(
        tracker.getStageInfo, {i for job in jobs for i in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update({name: getattr(stage, name)() for name in METRIC_NAMES})


@contextmanager
def planned_broadcasts():
    """Yield a list that collects the broadcast joins planned for each table written in the block."""
    joins = []
    original_write = DataFrameWriter.parquet

    def capture_joins_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        joins.extend(line for line in plan.splitlines() if "BroadcastHashJoin" in line)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_joins_and_write):
        yield joins
