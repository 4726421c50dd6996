"""Where a lakehouse lives: tags, names and the checkpoint location."""

from __future__ import annotations

from phi_lakehouse.session import Lakehouse, checkpoint_root, dataset_tag, new_run_id, warehouse_root


def test_dataset_tags_are_stable_and_distinct():
    assert dataset_tag("/data/sf0.01") == dataset_tag("/data/sf0.01/")
    assert dataset_tag("/data/sf0.01") != dataset_tag("/other/sf0.01")
    assert dataset_tag("/data/sf0.01").startswith("sf0.01-")


def test_lakehouse_layout_and_catalog_names(spark):
    lake = Lakehouse.for_source(spark, "/data/sf0.01")
    assert lake.root.startswith(warehouse_root(spark))
    assert lake.database.startswith("phi_sf0_01_") and lake.database.isidentifier()
    assert lake.table("patients") == f"{lake.database}.patients"
    assert lake.versioned("silver", "patients", "r1").endswith("/silver/patients__v/r1")


def test_checkpoints_follow_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_run_ids_sort_by_time_and_are_unique():
    ids = [new_run_id() for _ in range(50)]
    assert len(set(ids)) == 50 and ids[0][:15] <= ids[-1][:15]
