"""Several tables become current together, or not at all."""

from __future__ import annotations

from basketry.sources.catalog import Release, read_release


def test_readers_get_one_release(spark):
    def seen():
        return {name: {tuple(r) for r in df.collect()} for name, df in read_release(spark, "release_test").items()}

    first = Release(spark, "release_test")
    first.write(spark.createDataFrame([(1, "a"), (2, None)], "id long, part string"), "split", ["part"])
    assert first.write(spark.range(3), "plain").count() == 3
    first.switch()
    opened = read_release(spark, "release_test")
    before = seen()
    assert before == {"split": {(1, "a"), (2, None)}, "plain": {(0,), (1,), (2,)}}

    second = Release(spark, "release_test")
    second.write(spark.range(5), "plain")
    second.write(spark.range(0), "other")
    assert seen() == before  # stopped before its switch
    second.switch()
    second.switch()
    assert {name: len(rows) for name, rows in seen().items()} == {"plain": 5, "other": 0}
    assert opened["plain"].count() == 3 and opened["split"].count() == 2
