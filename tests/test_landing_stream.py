"""Tests that the landing stream uses a bounded number of tasks per micro-batch, regardless of file count."""

from shelflens.session import LISTING_PARALLELISM_KEY
from shelflens.sources.landing import stream_landing
from shelflens.streaming.live import start
from tests.support import collect_sorted


def test_task_count_is_bounded_for_micro_batch_with_many_files(spark, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    file_names = [f"{n:03}.json" for n in range(600)]
    session.conf.set(LISTING_PARALLELISM_KEY, 10_000)
    landing_dir.mkdir()
    for name in file_names:
        (landing_dir / name).write_text("{}")
    original_conf = session.conf.getAll
    stream_df = stream_landing(session, str(landing_dir))
    processed_files = []
    query = start(
        stream_df,
        str(tmp_path / "live"),
        lambda batch_df, _: processed_files.extend(
            collect_sorted(batch_df, "file_name")
        ),
        None,
    )
    query.awaitTermination()
    assert processed_files == file_names
    assert stream_df.sparkSession is session and session.conf.getAll == original_conf
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert max(task_counts) <= 2 * spark.sparkContext.defaultParallelism
