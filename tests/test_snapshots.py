"""The keyed snapshot table: upserts, compaction and replayed batches."""

from weekcast.streaming.snapshots import SnapshotTable

SCHEMA = "k long, v long"


def rows(table):
    return sorted((r["k"], r["v"]) for r in table.current().collect())


def test_upserts_compaction_and_replay(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    t = SnapshotTable(spark, str(tmp_path / "t"), ["k"], schema, compact_every=2)
    batches = [
        [(1, 10), (2, 20)],
        [(2, 21), (3, 30)],
        [(1, 11)],
        [(4, 40), (3, 31)],
        [(5, 50)],
    ]
    for i, b in enumerate(batches):
        t.upsert(spark.createDataFrame(b, schema), i)
    assert rows(t) == [(1, 11), (2, 21), (3, 31), (4, 40), (5, 50)]
    assert sorted((r["k"], r["v"]) for r in t.base_for(2).collect()) == [(1, 10), (2, 21), (3, 30)]
    # Replaying batch 3 with the same rows changes nothing.
    t.upsert(spark.createDataFrame(batches[3], schema), 3)
    assert rows(t) == [(1, 11), (2, 21), (3, 31), (4, 40), (5, 50)]
