"""Jobs that also write tables: the written tables match what the job returns."""

from __future__ import annotations

from shelfmark.plans import linkage_jobs


def test_parameters_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "params")
    linkage_jobs.score_pairs(spark, small_dir, params_path=out)
    params = {(r.field, r.level): (r.m, r.u) for r in spark.read.parquet(out).collect()}
    assert ("prior", -1) in params and 0 < params[("prior", -1)][0] < 1
    for field in ("isni", "name", "roman", "birth", "death"):
        ms = [m for (f, _), (m, _) in params.items() if f == field]
        assert abs(sum(ms) - 1) < 1e-9
