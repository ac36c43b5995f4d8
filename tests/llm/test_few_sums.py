"""Few preference pairs are added up by few tasks, however many partitions they lie in."""

from satstack.llm import quality


def test_pairs_of_many_partitions_are_added_up_together(spark):
    bins = [(bytearray([i % 3] * 14), bytearray([i % 2] * 14)) for i in range(100)]
    pairs = spark.createDataFrame(bins, "won binary, lost binary").repartition(40).checkpoint()
    context = spark.sparkContext
    context.setJobGroup("few sums", "")
    try:
        quality._fit(pairs, len(bins))
    finally:
        context._jsc.clearJobGroup()
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("few sums") for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 40
