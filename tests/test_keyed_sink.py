"""Merging of a stream's batches: nothing lost, repeats and crashes included."""

import os

from ashmap.streaming import keyed_sink

SCHEMA = "k long, v long"


def batch(spark, number):
    """Invented rows: key 0 changes in every batch, and each batch brings a key of its own."""
    return spark.createDataFrame([(0, number), (number + 1, number)], SCHEMA)


def rows(spark, sink):
    return {r.k: r.v for r in keyed_sink.current(spark, sink, ["k"], SCHEMA).collect()}


def test_reads_stay_short_and_complete(spark, tmp_path):
    sink = str(tmp_path / "sink")
    assert rows(spark, sink) == {}
    write = keyed_sink.writer(sink, ["k"], merge_after=4)
    for number in range(14):
        write(batch(spark, number), number)
        assert rows(spark, sink) == {0: number, **{n + 1: n for n in range(number + 1)}}
        assert len(keyed_sink._parts(spark, sink)[1]) <= 5
    write(batch(spark, 13), 13)  # repeated after a failure
    assert rows(spark, sink) == {0: 13, **{n + 1: n for n in range(14)}}


def test_unfinished_merge_is_ignored_and_made_again(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write = keyed_sink.writer(sink, ["k"], merge_after=3)
    for number in range(4):
        write(batch(spark, number), number)
    marker = os.path.join(sink, "merged", "2", "_SUCCESS")
    os.rename(marker, str(tmp_path / "kept"))  # as after a crash within the merge in batch 3
    want = {0: 3, 1: 0, 2: 1, 3: 2, 4: 3}
    assert rows(spark, sink) == want
    write(batch(spark, 3), 3)
    assert os.path.exists(marker) and rows(spark, sink) == want
