"""Stream jobs, stopped and restarted part-way, end where a batch computation does."""

from pyspark.sql import functions as F

from jobledger import jobs
from jobledger.operators import rollups
from jobledger.sources.tables import read_table
from jobledger.streaming import history, labor_hours, trip_feed


def _split_into_files(df, folder, parts):
    # One file per part, written in order, so the stream sees several arrivals.
    for i in range(parts):
        df.where(f"pmod(hash(*), {parts}) = {i}").coalesce(1).write.parquet(f"{folder}/part={i:02d}")


def test_trip_feed_survives_restart(spark, edge_repeated, tmp_path):
    source = str(tmp_path / "source")
    _split_into_files(edge_repeated.trips, source, 3)
    glob = f"{source}/part=*/*.parquet"
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "ck")
    # The second start finds nothing new and must not repeat a trip.
    trip_feed.start_trip_feed(spark, glob, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    trip_feed.start_trip_feed(spark, glob, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, trip_feed.read_trip_target(spark, target).collect()), key=repr)
    keyed = edge_repeated.trips.where("cod_desplazamiento is not null").distinct()
    expected = keyed.unionByName(edge_repeated.trips.where("cod_desplazamiento is null"))
    assert got == sorted(map(tuple, expected.collect()), key=repr)


def test_labor_hours_stream_matches_batch(spark, edge_repeated, tmp_path):
    source = str(tmp_path / "source")
    _split_into_files(edge_repeated.labor, source, 3)
    glob = f"{source}/part=*/*.parquet"
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "ck")
    labor_hours.start_labor_hours(spark, glob, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    labor_hours.start_labor_hours(spark, glob, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = {r.cod_incidencia: r.horas for r in labor_hours.current_hours(spark, target).collect()}
    expected = {r.cod_incidencia: r.horas for r in rollups.hours_per_order(edge_repeated.labor).collect()}
    assert got == expected


def test_streams_go_on_after_a_stop(spark, sf001, tmp_path):
    """Half the files, a stop, then the rest with lines that repeat: the result is that of one pass."""
    exports, folder = str(tmp_path / "exports"), str(tmp_path / "run")
    tables = {name: read_table(spark, sf001, name) for name in ("labor", "materials", "trips")}
    early = F.col("cod_incidencia") % 2 == 0
    for name, table in tables.items():
        table.where(early).repartition(2).write.parquet(f"{exports}/{name}.parquet")
    first = jobs.margin_alert_stream(spark, exports, f"{folder}/alerts").count()
    jobs.trip_feed_stream_load(spark, exports, f"{folder}/trips")
    for name, table in tables.items():
        again = table.where(early).where("cod_incidencia % 3 = 0") if name != "materials" else table.limit(0)
        table.where(~early | early.isNull()).unionByName(again).write.mode("append").parquet(f"{exports}/{name}.parquet")
    alerts = jobs.margin_alert_stream(spark, exports, f"{folder}/alerts")
    whole = jobs.margin_alert_stream(spark, sf001)
    assert 0 < first < alerts.count()
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, whole.collect()))
    trips = jobs.trip_feed_stream_load(spark, exports, f"{folder}/trips")
    assert trips.exceptAll(jobs.trip_feed_stream_load(spark, sf001)).count() == 0
    assert trips.count() == jobs.trip_feed_stream_load(spark, sf001).count()


def test_readers_skip_history_before_a_full_copy(spark, tmp_path):
    target = str(tmp_path / "target")
    write = history.history_writer(target, "k", full_every=2)
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 22)], [(4, None)]]
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k int, v int"), n)
    write(spark.createDataFrame(batches[-1], "k int, v int"), 4)  # replayed after a stop
    stored = spark.read.parquet(target)
    read = {(r.kind, r.batch_id) for r in history.recent(stored).collect()}
    assert read == {("full", 2), ("changes", 3), ("changes", 4)}
    assert sorted(map(tuple, history.current(stored, "k").collect())) == [(1, 11), (2, 22), (3, 30), (4, None)]
