from larder.session import new_folder, shared_dir


def test_work_goes_under_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_folder(spark, "load"), new_folder(spark, "load")
    assert first != second and first.startswith(folder + "/load-")
