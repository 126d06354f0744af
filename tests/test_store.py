"""The table store: committed tables, replacement on rerun, restart after a
stop that left a table half written."""

from __future__ import annotations

from sitescope import jobs
from sitescope.sources import store
from sitescope.sources.store import Warehouse


def test_refresh_replaces_and_recovers_a_half_written_table(spark, odd_dir, tmp_path):
    first = {r.table_name: r.row_count for r in jobs.warehouse_refresh(spark, odd_dir).collect()}
    again = {r.table_name: r.row_count for r in jobs.warehouse_refresh(spark, odd_dir).collect()}
    assert first == again

    wh = jobs.open_warehouse(spark, odd_dir)
    assert wh.has("competitors")
    # A stopped job leaves data files but no commit marker: such a folder
    # does not count as a table and is rebuilt on the next use.
    other = Warehouse(spark, odd_dir, root=str(tmp_path / "store"))
    for name, build in jobs.BUILDERS.items():
        other.register(name, build)
    half = tmp_path / "store" / "tables" / "categories" / "v9"
    half.mkdir(parents=True)
    (half / "part-00000.parquet").write_bytes(b"")
    assert not other.has("categories")
    rebuilt = other.table("categories")
    assert other.has("categories")
    assert rebuilt.count() == first["categories"]


def test_readers_keep_their_version_and_tables_can_be_rewritten_from_themselves(spark, tmp_path):
    one, two = (Warehouse(session, str(tmp_path), root=str(tmp_path / "store"))
                for session in (spark, spark.newSession()))
    first = one.write("numbers", spark.range(3))
    two.write("numbers", two.read("numbers").selectExpr("id + 10 AS id"))
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    assert sorted(r.id for r in one.read("numbers").collect()) == [10, 11, 12]
    # a stopped write leaves a version without a commit marker, which readers pass over
    (tmp_path / "store" / "tables" / "numbers" / one.new_version("x").split("/")[1]).mkdir()
    assert one.read("numbers").count() == 3


def test_gathered_tables_and_models_outlive_a_change_of_the_code(spark, tmp_path, monkeypatch):
    before = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(store.default_root, "__defaults__", ("another digest",))
    after = Warehouse(spark, str(tmp_path))
    assert before.path("dim_properties") != after.path("dim_properties")
    for name in store.DURABLE_TABLES:
        assert before.path(name) == after.path(name)
    assert before.stream_path("x") == after.stream_path("x")
    assert before.new_model_path("x").split("/models/")[0] == after.new_model_path("x").split("/models/")[0]
