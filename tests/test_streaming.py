"""Streaming ingest and download upserts: arrival order, repeats, stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from diamondlake.operators.dedup import current_pitches
from diamondlake.schema import LANDED_PITCH_COLUMNS
from diamondlake.sources.tables import FETCH_LOG, PITCH_LOG, load_tables
from diamondlake.streaming.ingest import (
    landed_pitch_stream,
    read_current_table,
    run_current_pitch_stream,
)


def same_rows(a, b):
    a, b = a.select(*LANDED_PITCH_COLUMNS), b.select(*LANDED_PITCH_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, name):
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_survives_restart_and_late_old_downloads(spark, odd_dir, scratch):
    tables = load_tables(spark, odd_dir)
    pitches, fetch_log = tables[PITCH_LOG], tables[FETCH_LOG]
    stamped = pitches.join(fetch_log.select("fetch_id", "requested_at"), "fetch_id")
    newer = stamped.where(F.col("fetch_id") % 2 == 0).select(*pitches.columns)
    older = stamped.where(F.col("fetch_id") % 2 == 1).select(*pitches.columns)
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")

    land(newer, landing, "part-a")
    stream = landed_pitch_stream(spark, landing, "*.parquet", pitches.schema)
    run_current_pitch_stream(stream, fetch_log, table, checkpoint).awaitTermination()
    first = read_current_table(spark, table).count()

    land(older, landing, "part-b")
    land(newer.limit(500), landing, "part-c")
    stream = landed_pitch_stream(spark, landing, "*.parquet", pitches.schema)
    run_current_pitch_stream(stream, fetch_log, table, checkpoint).awaitTermination()

    result = read_current_table(spark, table)
    assert first <= result.count()
    assert same_rows(result, current_pitches(pitches, fetch_log))
    batches = spark.read.parquet(table).select("batch_id").distinct().count()
    assert batches == 2


def test_run_values_stay_current_across_batches(spark, odd_dir, scratch):
    from diamondlake.operators.expectancy import run_values
    from diamondlake.operators.normalize import normalize_pitches
    from diamondlake.streaming.run_values import read_run_values, run_value_stream

    tables = load_tables(spark, odd_dir)
    pitches, fetch_log = tables[PITCH_LOG], tables[FETCH_LOG]
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "values")
    parts = [pitches.where(F.col("fetch_id") % 2 == k) for k in (1, 0)]
    for k, part in enumerate(parts):
        land(part, landing, f"part-{k}")
        stream = landed_pitch_stream(spark, landing, "*.parquet", pitches.schema)
        run_value_stream(stream, fetch_log, root).awaitTermination()
    got = {r.event_type: r for r in read_run_values(spark, root).collect()}
    expected = run_values(normalize_pitches(current_pitches(pitches, fetch_log))).collect()
    assert set(got) == {r.event_type for r in expected}
    for r in expected:
        g = got[r.event_type]
        assert g.n == r.n
        assert (g.ave_runs, g.starting_re, g.run_value) == pytest.approx(
            (r.ave_runs, r.starting_re, r.run_value), nan_ok=True
        )


def test_compaction_keeps_the_current_table(spark, odd_dir, scratch):
    from diamondlake.streaming.ingest import compact_current_table, compacted_through

    tables = load_tables(spark, odd_dir)
    pitches, fetch_log = tables[PITCH_LOG], tables[FETCH_LOG]
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    parts = [pitches.where(F.col("fetch_id") % 3 == k) for k in (2, 0, 1)]

    def ingest(k):
        land(parts[k], landing, f"part-{k}")
        stream = landed_pitch_stream(spark, landing, "*.parquet", pitches.schema)
        run_current_pitch_stream(stream, fetch_log, table, checkpoint).awaitTermination()

    assert compact_current_table(spark, table) is None
    ingest(0)
    ingest(1)
    before = read_current_table(spark, table)
    through = compact_current_table(spark, table)
    assert through == 1 and compacted_through(spark, table) == 1
    assert same_rows(read_current_table(spark, table), before)
    assert compact_current_table(spark, table) == 1

    ingest(2)  # a batch after the snapshot, holding older and newer downloads
    expected = current_pitches(pitches, fetch_log)
    assert same_rows(read_current_table(spark, table), expected)
    assert compact_current_table(spark, table) == 2
    assert same_rows(read_current_table(spark, table), expected)


def test_run_values_stay_current_after_compaction(spark, odd_dir, scratch):
    from diamondlake.operators.expectancy import run_values
    from diamondlake.operators.normalize import normalize_pitches
    from diamondlake.streaming.ingest import compact_current_table
    from diamondlake.streaming.run_values import (
        compact_contributions,
        current_contributions,
        read_run_values,
        run_value_stream,
        run_values_from_contributions,
    )

    tables = load_tables(spark, odd_dir)
    pitches, fetch_log = tables[PITCH_LOG], tables[FETCH_LOG]
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "values")
    parts = [pitches.where(F.col("fetch_id") % 2 == k) for k in (0, 1)]
    for k, part in enumerate(parts):
        land(part, landing, f"part-{k}")
        stream = landed_pitch_stream(spark, landing, "*.parquet", pitches.schema)
        run_value_stream(stream, fetch_log, root).awaitTermination()
        assert compact_current_table(spark, os.path.join(root, "table")) == k
        assert compact_contributions(spark, root) == k
    expected = run_values(normalize_pitches(current_pitches(pitches, fetch_log))).collect()
    from_snapshot = run_values_from_contributions(current_contributions(spark, root))
    for table in (read_run_values(spark, root), from_snapshot):
        got = {r.event_type: r for r in table.collect()}
        assert set(got) == {r.event_type for r in expected}
        for r in expected:
            g = got[r.event_type]
            assert g.n == r.n
            assert (g.ave_runs, g.starting_re, g.run_value) == pytest.approx(
                (r.ave_runs, r.starting_re, r.run_value), nan_ok=True
            )


def test_jobs_stream_a_pitch_log_of_part_files(spark, small_dir, scratch):
    from diamondlake.plans import analysis, ingest
    from diamondlake.streaming import jobs

    for name in ("fetch_log", "person_register"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    pitches = spark.read.parquet(f"{small_dir}/pitch_log.parquet")
    pitches.repartition(3).write.parquet(f"{scratch}/pitch_log.parquet")
    current = ingest.current_pitches(spark, small_dir)
    streamed = jobs.stream_ingest_pitches(spark, scratch).select(*current.columns)
    assert streamed.count() == current.count()
    assert streamed.exceptAll(current).count() == 0
    values = analysis.run_values(spark, small_dir).select("event_type", "n")
    assert jobs.stream_run_values(spark, scratch).select("event_type", "n").exceptAll(values).count() == 0
