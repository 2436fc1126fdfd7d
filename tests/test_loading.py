from jobledger.operators import incremental


def _exports(tables):
    return {"work_orders": tables.work_orders, "labor": tables.labor, "materials": tables.materials, "trips": tables.trips}


def test_second_load_inserts_nothing(spark, edge_repeated, tmp_path):
    root = str(tmp_path / "targets")
    first = incremental.load_exports(spark, _exports(edge_repeated), root, 1)
    second = incremental.load_exports(spark, _exports(edge_repeated), root, 2)
    assert [r[3] for r in first] == [7, 6, 3, 5]
    assert [r[3] for r in second] == [0, 0, 0, 0]
    target = incremental.read_target(spark, f"{root}/materials", "materials")
    assert sorted(map(tuple, target.collect())) == sorted(map(tuple, edge_repeated.materials.collect()))


def test_restarted_run_ends_in_same_state(spark, edge_repeated, tmp_path):
    root = str(tmp_path / "targets")
    exports = _exports(edge_repeated)
    # A run that stopped after its first table, then the whole run again.
    incremental.load_exports(spark, {"work_orders": exports["work_orders"]}, root, 1)
    incremental.load_exports(spark, exports, root, 1)
    incremental.load_exports(spark, exports, root, 2)
    for name, df in exports.items():
        target = incremental.read_target(spark, f"{root}/{name}", name)
        assert sorted(map(tuple, target.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_identical_material_lines_count(spark, edge):
    batch = edge.materials.unionByName(edge.materials)
    fresh = incremental.new_lines_by_content(batch, edge.materials)
    assert fresh.count() == 3
    assert incremental.new_lines_by_content(edge.materials, batch).count() == 0


def test_new_rows_keeps_null_keys_and_batch_repeats(edge_repeated):
    from pyspark.sql import functions as F

    keyless = edge_repeated.trips.where("cod_desplazamiento = 1").withColumn("cod_desplazamiento", F.lit(None).cast("bigint"))
    trips = edge_repeated.trips.unionByName(keyless)
    target = trips.where("cod_desplazamiento < 3")
    fresh = incremental.new_rows(trips, target, "cod_desplazamiento").collect()
    assert sorted((r.cod_desplazamiento is None, r.cod_desplazamiento) for r in fresh) == [
        (False, 3),
        (False, 3),
        (False, 4),
        (True, None),
    ]


def test_manifest_skips_missing_feeds(spark, edge, tmp_path):
    from jobledger.sources import files

    feeds_dir = tmp_path / "feeds"
    files.write_csv(edge.labor, str(feeds_dir / "labor"))
    files.write_csv(edge.work_orders, str(feeds_dir / "work_orders"))
    feeds = [
        (str(feeds_dir / "labor"), "labor"),
        (str(feeds_dir / "trips"), "trips"),
        (str(feeds_dir / "work_orders"), "work_orders"),
    ]
    report = incremental.ingest_manifest(spark, feeds, str(tmp_path / "targets"), 1)
    assert report == [("work_orders", 1, "ok", 5), ("labor", 1, "ok", 5), ("trips", 1, "missing", 0)]
    again = incremental.ingest_manifest(spark, feeds, str(tmp_path / "targets"), 2)
    assert [r[3] for r in again] == [0, 0, 0]
    loaded = incremental.read_target(spark, str(tmp_path / "targets" / "labor"), "labor")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, edge.labor.collect()))
