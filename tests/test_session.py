"""Intermediate tables are deleted only if this process wrote them."""

from __future__ import annotations

import os

from quire.session import discard, materialize


def test_discard_deletes_only_written_tables(spark, tmp_path):
    other = str(tmp_path / "other")
    spark.range(3).write.parquet(other)
    kept, gone = materialize(spark.range(5), "kept"), materialize(spark.range(4), "gone")
    folder = lambda t: os.path.dirname(t.inputFiles()[0].removeprefix("file:")).replace("///", "/")
    paths = [folder(kept), folder(gone)]
    discard(gone)
    discard(spark.read.parquet(other))
    discard(kept.where("id > 1"))
    assert [os.path.exists(p) for p in paths] == [True, False] and os.path.exists(other)
    assert kept.count() == 5
