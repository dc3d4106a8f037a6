"""The facade over one warehouse folder."""

import os

import pytest
from pyspark.sql import functions as F

from itemwise.operators.reshape import ReshapeError
from itemwise.sources.versions import publish
from itemwise.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.001"))


def test_discovery(wh):
    assert wh.list_tables().count() == wh.store.listing().count()
    assert "has_item_text" in wh.list_tables(with_metadata=True).columns
    assert wh.search(density=None).count() == wh.catalog().count()
    assert wh.info().count() == wh.store.dataset_props().select("source").distinct().count()
    assert wh.info("POOLED_CLASSROOM_PANEL").count() == 1
    assert wh.describe("longitudinal").count() == 2
    assert wh.describe("n_items").first()["count"] >= 1
    with pytest.raises(ValueError):
        wh.describe("colour")


def test_fetch_forms(wh):
    name = "pooled_classroom_panel"
    rows = wh.fetch(name)
    assert rows.count() == wh.store.responses().where(F.col("table_name") == name).count()
    assert rows.columns[4:6] == ["resp", "resp_raw"]
    assert wh.fetch([name, name, "not_listed"]).count() == rows.count()
    assert wh.fetch(name, dedup=True).count() <= rows.count()
    wide = wh.fetch(name, wide=True)
    assert wide.columns == ["table_name", "id", "item", "value"] and wide.count() > 0
    maps = wh.fetch(name, wide=True, layout="map")
    assert maps.columns == ["table_name", "id", "cells"]
    assert maps.count() == wide.select("id").distinct().count()
    with pytest.raises(ValueError):
        wh.fetch([])
    with pytest.raises(ValueError):
        wh.fetch(name, wide=True, layout="grid")


def test_citations_and_export(wh, scratch):
    names = [r["name"] for r in wh.search(density=None).collect()]
    entries = wh.save_citations(names, os.path.join(scratch, "refs.bib"))
    assert entries.count() >= 1
    assert os.path.exists(os.path.join(scratch, "refs.bib"))
    result = wh.export("pooled_classroom_panel", os.path.join(scratch, "p"), fmt="parquet")
    assert result.status == "written"


def test_waves_coverage_and_maps(wh):
    waves = wh.waves()
    assert waves.where("is_modal").groupBy("table_name").count().where("count > 1").count() == 0
    total = waves.agg(F.sum("rows")).first()[0]
    assert total == wh.store.responses().count()
    assert set(wh.item_text_coverage().columns) == {"table", "item", "in_matrix", "has_text"}
    modal_rows = waves.where("is_modal OR wave IS NULL").agg(F.sum("rows")).first()[0]
    assert wh.items().agg(F.sum("rows")).first()[0] <= modal_rows
    agreement = wh.rater_agreement().collect()
    assert all(r["agreeing_slots"] <= r["multi_rated_slots"] <= r["rated_slots"] for r in agreement)
    one = wh.store.responses().where(F.col("table_name") == "pooled_classroom_panel")
    maps = wh.response_maps(one)
    assert maps.count() == wh.response_matrix(one).select("id").distinct().count()


def test_other_sources_and_names_not_found(wh):
    rows = wh.store.responses().select(F.col("table_name").alias("name")).distinct()
    sim = rows.join(wh.store.listing().where("source = 'sim'"), "name", "left_semi").first()["name"]
    assert wh.fetch(sim, source="sim").count() > 0
    assert [r["name"] for r in wh.not_found([sim, "no_such_study"], "sim").collect()] == [
        "no_such_study"]


def test_wide_table(wh):
    wide = wh.wide_table("pooled_classroom_panel")
    long_form = wh.fetch("pooled_classroom_panel", wide=True)
    assert wide.count() == long_form.select("id").distinct().count()
    assert len(wide.columns) == 1 + long_form.select("item").distinct().count()
    with pytest.raises(ValueError, match="no_such_study"):
        wh.wide_table("no_such_study")
    listed = wh.store.listing().where("source = 'main'").select("name").distinct()
    timed = (wh.store.responses().where("date is not null")
             .join(listed, F.col("table_name") == F.col("name"), "left_semi").first())
    with pytest.raises(ReshapeError, match=timed["table_name"]):
        wh.wide_table(timed["table_name"])


def test_catalog_shows_the_latest_published_statistics(spark, data_root, scratch):
    folder = os.path.join(scratch, "stats")
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"), statistics=folder)
    own = wh.store.stats()
    for count in (11, 22):
        publish(own.withColumn("n_responses", F.lit(count).cast("long")), folder)
    shown = {r["n_responses"] for r in wh.catalog().select("n_responses").distinct().collect()}
    assert shown - {None} == {22}
