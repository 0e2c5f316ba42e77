"""Invariants of the store jobs over the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from wardline.operators import store as S
from wardline.operators.paging import check_page
from wardline.plans import radiographs, store


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unnesting_documents_gives_the_flat_store(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = store.nest_patient_documents(spark, root)
    flat = store.replace_admissions(spark, root).drop("batch_folder")
    assert S.unnest_admissions(docs).exceptAll(flat).isEmpty()
    assert flat.exceptAll(S.unnest_admissions(docs)).isEmpty()
    rad = S.unnest_radiographs(docs).select("patient_external_id", "object_key")
    attached = radiographs.unnest_radiographs(spark, root).select("patient_external_id", "object_key")
    assert rad.exceptAll(attached).isEmpty() and attached.exceptAll(rad).isEmpty()
    totals = store.total_counts(spark, root).first()
    assert totals.patients == docs.count()
    assert totals.admissions == docs.select(F.sum(F.size("admissions"))).first()[0]


def test_documents_are_sorted_and_empty_arrays_kept(spark, sf001):
    docs = store.nest_patient_documents(spark, sf001).collect()
    for d in docs:
        keys = [(a.admission_date, a.department) for a in d.admissions]
        assert keys == sorted(keys)
        assert [r.object_key for r in d.radiographs] == sorted(r.object_key for r in d.radiographs)
    assert any(len(d.admissions) == 0 for d in docs) or all(d.admissions is not None for d in docs)


def test_insert_only_inserts_each_id_once(spark):
    import os
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    out = store.insert_only_patients(spark, root)
    inserted = out.filter(F.col("outcome") == "inserted").groupBy("external_id").count()
    assert inserted.filter(F.col("count") != 1).isEmpty()
    assert inserted.count() == out.select("external_id").distinct().count()
    upserted = store.upsert_patients(spark, root)
    assert upserted.count() == inserted.count()
    assert upserted.filter(F.col("created_at") > F.col("updated_at")).isEmpty()


def test_paging_limits_are_checked():
    for bad in ((0, 0), (501, 0), (10, -1)):
        with pytest.raises(ValueError):
            check_page(*bad)


def test_pages_carry_the_unpaged_total(spark, sf001):
    page = store.page_patients(spark, sf001, limit=5, offset=3).collect()
    all_ids = sorted(r.external_id for r in store.upsert_patients(spark, sf001).collect())
    assert [r.external_id for r in page] == all_ids[3:8]
    assert {r.total for r in page} == {len(all_ids)}
    assert store.page_patients(spark, sf001, limit=5, offset=10_000).count() == 0


def test_intake_counts_balance(spark, sf001, odd):
    for root in (sf001, odd):
        r = radiographs.radiograph_ingest_run(spark, root).first()
        assert r.files_seen == r.admitted + r.skipped == r.admitted + sum(r.skipped_by_reason.values())
        assert r.stored_keys == r.attached + r.orphans


def test_stored_bytes_are_the_latest_version(spark, sf001):
    stored = radiographs.stored_images(spark, sf001)
    synced = radiographs.image_sync(spark, sf001)
    joined = stored.join(synced, "object_key")
    assert joined.filter(F.col("modification_time") != F.col("stored_modification_time")).isEmpty()
    assert stored.count() == synced.count()


def test_lookup_by_list_and_by_frame_agree(spark, sf001):
    ids = ["HOSP-000007", "HOSP-999999", "hosp-000007", "HOSP-000007"]
    by_list = store.patient_lookup(spark, sf001, ids)
    frame = spark.createDataFrame([(i,) for i in ids], "external_id string")
    by_frame = store.patient_lookup(spark, sf001, frame)
    assert by_list.exceptAll(by_frame).isEmpty() and by_frame.exceptAll(by_list).isEmpty()
    assert {r.external_id for r in by_list.collect()} <= {"HOSP-000007"}


def test_image_fetch_found_and_not_found(spark, sf001):
    stored = radiographs.image_sync(spark, sf001).select("object_key", "stored_length").first()
    keys = spark.createDataFrame([(stored.object_key,), (stored.object_key,), ("HOSP-999999/none.png",)],
                                 "object_key string")
    got = {r.object_key: r for r in radiographs.image_fetch(spark, sf001, keys).collect()}
    assert len(got) == 2
    hit = got[stored.object_key]
    assert hit.found and hit.length == stored.stored_length == len(hit.content)
    miss = got["HOSP-999999/none.png"]
    assert not miss.found and miss.length is None and miss.content is None
