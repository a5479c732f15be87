"""Folding stream batches into snapshots never changes what readers see."""

from careflow.streaming.sink import epoch_writer, fold_batches, latest_versions


def test_readers_see_one_snapshot_and_the_batches_since(spark, scratch):
    path, expected = f"{scratch}/folded/sink", {}
    write = epoch_writer(path)

    def add(epoch, rows):
        write(spark.createDataFrame(rows, "k int, v int"), epoch)
        expected.update(rows)

    def state():
        df = latest_versions(spark, path, ["k"], ["k", "v"])
        return dict(map(tuple, df.collect()))

    for epoch in range(4):
        add(epoch, [(epoch, epoch), (9, epoch)])
    assert fold_batches(spark, path, ["k"], at_least=4) == -1  # the latest batch may still be written again
    assert fold_batches(spark, path, ["k"], at_least=3) == 2
    write(spark.createDataFrame([(0, -1), (8, -1)], "k int, v int"), 0)  # nobody reads folded batches any more
    assert state() == expected
    add(3, [(3, 33), (9, 33)])  # a restart repeats the latest batch
    add(4, [(0, 44)])
    add(5, [(5, 55)])
    assert state() == expected
    # A fold that stopped half-way leaves a snapshot that nothing refers to.
    spark.createDataFrame([(0, 7, 7)], "k int, v int, epoch int").write.parquet(f"{path}-snapshots/until=4")
    assert state() == expected
    assert fold_batches(spark, path, ["k"], at_least=1) == 4
    write(spark.createDataFrame([(0, -1)], "k int, v int"), 4)
    assert state() == expected
