from pinpulse.sources.sinks import RunWriter, latest_run, read_table


def test_runs_become_current_on_commit(spark, scratch_dir):
    root = f"{scratch_dir}/results"
    assert latest_run(spark, root) is None
    first = RunWriter(spark, root)
    first.write("t", spark.range(3))
    assert read_table(spark, root, "t") is None  # not committed yet
    first.commit()
    assert read_table(spark, root, "t").count() == 3
    interrupted = RunWriter(spark, root)
    interrupted.write("t", spark.range(5))
    assert read_table(spark, root, "t").count() == 3  # an uncommitted run is not seen
    second = RunWriter(spark, root)
    second.write("t", spark.range(7))
    second.commit()
    assert read_table(spark, root, "t").count() == 7
    assert latest_run(spark, root) == second.run_id


def test_table_is_read_from_the_latest_run_that_wrote_it(spark, scratch_dir):
    first = RunWriter(spark, scratch_dir)
    first.write("kept", spark.range(3))
    first.commit()
    second = RunWriter(spark, scratch_dir)
    second.write("other", spark.range(5))
    second.commit()
    assert read_table(spark, scratch_dir, "kept").count() == 3
    assert read_table(spark, scratch_dir, "other").count() == 5
    assert read_table(spark, scratch_dir, "missing") is None
