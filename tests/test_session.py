from loom.session import checkpoint_root, fresh_work_dir


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir() is not None
