"""Machine-independent cost metrics for pipeline steps."""

import uuid


def count_jobs(spark, func, *args, **kwargs):
    """Count the Spark jobs triggered by ``func``, including those from threads it starts."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        func(*args, **kwargs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
