"""The stored live summary after late readings were merged into it."""

from __future__ import annotations

from civicflow import schemas as S
from civicflow.plans import energy


def test_compaction_keeps_ids_and_repeats_nothing(spark, tmp_path):
    window = ("2025-03-01", "2025-03-01 10:00:00", "2025-03-01 10:15:00")
    log = spark.createDataFrame([(w, *window, float(b), 0.9, 230, b) for w in ("\\x", "\\", "", None) for b in (1, 2)], S.REVISION_SCHEMA)
    once = energy.upsert_latest(spark, None, log.where("batch_id = 1"), str(tmp_path / "1"))
    assert {r.batch_id for r in once.collect()} == {1}
    energy.upsert_latest(spark, str(tmp_path / "1"), log, str(tmp_path / "2"))
    twice = energy.upsert_latest(spark, str(tmp_path / "2"), log, str(tmp_path / "3"))
    assert sorted(twice.collect(), key=str) == sorted(log.where("batch_id = 2").collect(), key=str)
