from casewatch.workspace import run_dir, shared_dir


def test_runs_get_new_folders_under_the_configured_checkpoint_dir(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(base + "/job-") and second.startswith(base + "/job-")
