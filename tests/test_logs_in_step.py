"""Logs that are read together advance together, whatever their sizes."""

from ledgerlink.sources import topics


def test_a_micro_batch_takes_the_same_part_of_each_log(spark, tmp_path):
    paths = []
    for name, size in (("long", 3_000), ("short", 1_000), ("none", 0)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.parquet").write_bytes(bytes(size))  # only sizes count here
        paths.append(str(tmp_path / name))
    long, short = topics.batch_shares(spark, paths[:2])
    assert (long, short) == (topics.BATCH_BYTES * 3 // 2, topics.BATCH_BYTES // 2)
    assert all(share > 0 for share in topics.batch_shares(spark, [*paths, str(tmp_path / "missing")]))
