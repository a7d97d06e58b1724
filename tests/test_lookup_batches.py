"""Look-up manifests: every id in exactly one batch of bounded size, with its clause."""

from __future__ import annotations

import math

import pytest

from shelfmark.operators import enrich as E
from shelfmark.plans import enrich_jobs


@pytest.mark.parametrize("service", ["sru", "sparql"])
def test_batches_cover_ids_once(spark, service):
    ids = [f"{i:015d}X" for i in range(0, 230, 3)] + ["0000000000000010"]
    pending = spark.createDataFrame([(i,) for i in ids], "isni string")
    batches = E.lookup_batches(pending, 7, service).collect()
    seen = [i for b in batches for i in b.ids]
    assert sorted(seen) == sorted(ids)
    assert len(batches) == math.ceil(len(ids) / 7)
    assert len({b.batch_id for b in batches}) == len(batches)
    for b in batches:
        assert 1 <= b.n == len(b.ids) <= 7 and b.ids == sorted(b.ids)
        if service == "sru":
            assert b.clause == " or ".join(f'pica.isn = "{i}"' for i in b.ids)
        else:
            assert all(f'"{i}"' in b.clause for i in b.ids) and "wdt:P213" in b.clause


def test_wikidata_manifest_holds_the_unlinked(spark, small_dir):
    linked = enrich_jobs.wikidata_isni_linking(spark, small_dir)
    missing = sorted(r.isni for r in linked.where("status = 'missing'").collect())
    batches = enrich_jobs.wikidata_lookup_batches(spark, small_dir).collect()
    assert sorted(i for b in batches if b.kind == "isni" for i in b.ids) == missing
    stored = spark.read.parquet(f"{small_dir}/isni_records.parquet").collect()
    superseded = sorted({m.strip() for r in stored if r.isni in set(missing) for m in (r.merged_isni or [])
                         if m and m.strip()})
    assert sorted(i for b in batches if b.kind == "merged" for i in b.ids) == superseded
    assert all(b.n <= (10 if b.kind == "isni" else 20) for b in batches)
