"""Damaged downloads, sets of published tables, and the two editions of a pitch."""

import os
from datetime import datetime

import pytest

from diamondlake.operators.dedup import first_and_latest_pitches
from diamondlake.operators import reports as report_tables
from diamondlake.plans import editions, reports
from diamondlake.sources.landed import read_batches
from diamondlake.sources.publishing import manifest, publish, read_published
from diamondlake.sources.verified import load_verified
from tests.sql_compare import assert_same, duck


@pytest.fixture
def landed(spark, small_dir, scratch):
    """Five downloads: two whole ones, one cut in half, one with a broken page, one that is no table."""
    folder = f"{scratch}/landed"
    os.makedirs(folder)
    pitches = spark.read.parquet(f"{small_dir}/pitch_log.parquet").limit(400).toPandas()
    for k in range(4):
        pitches[100 * k : 100 * k + 100].to_parquet(f"{folder}/{k}.parquet", index=False)
    with open(f"{folder}/1.parquet", "r+b") as file:
        file.truncate(os.path.getsize(f"{folder}/1.parquet") // 2)
    with open(f"{folder}/2.parquet", "r+b") as file:  # the footer stays whole
        file.seek(4)
        file.write(bytes(300))
    with open(f"{folder}/4.parquet", "w") as file:
        file.write("no table")
    return folder, pitches


def test_damaged_downloads_add_no_rows_and_are_kept_whole(spark, landed, scratch):
    folder, pitches = landed
    loaded = load_verified(spark, [folder], f"{scratch}/out")
    files = {os.path.basename(row.path): (row.status, row.rows) for row in loaded.files.collect()}
    assert files == {"0.parquet": ("loaded", 100), "3.parquet": ("loaded", 100),
                     **{f"{k}.parquet": ("damaged", 0) for k in (1, 2, 4)}}
    key = ["game_pk", "at_bat_number", "pitch_number", "fetch_id"]
    rows = [tuple(row) for row in spark.read.parquet(loaded.table).select(*key).collect()]
    whole = pitches[key].iloc[[*range(100), *range(300, 400)]]
    assert sorted(rows) == sorted(whole.itertuples(index=False, name=None))
    for row in spark.read.parquet(loaded.quarantine).collect():
        with open(f"{folder}/{os.path.basename(row.path)}", "rb") as file:
            assert bytes(row.content) == file.read()
        assert row.problem


def test_landed_batches_list_damaged_parquet_files(spark, landed):
    folder, _ = landed
    batches = read_batches(spark, [folder, f"{folder}/missing"])
    assert batches.rows.count() == 200
    assert sorted(os.path.basename(row.path) for row in batches.unreadable.collect()) == [
        "1.parquet", "2.parquet", "4.parquet"
    ]


def test_only_damaged_downloads(spark, landed, scratch):
    folder, _ = landed
    loaded = load_verified(spark, [f"{folder}/1.parquet", f"{folder}/4.parquet"], f"{scratch}/out")
    assert loaded.files.where("status = 'damaged' and rows = 0").count() == 2
    assert not os.path.exists(loaded.table)
    assert read_batches(spark, [f"{folder}/4.parquet"]).rows.count() == 0


def test_a_set_is_published_whole_or_not_at_all(spark, scratch):
    def table(value):
        return lambda path: spark.range(value).write.parquet(path)

    def stopped(path):
        raise RuntimeError("stopped halfway")

    assert manifest(spark, scratch).count() == 0
    with pytest.raises(LookupError):
        read_published(spark, scratch, "a")
    assert publish(spark, scratch, {"a": table(1), "b": table(2)}) == 1
    with pytest.raises(RuntimeError):
        publish(spark, scratch, {"a": table(5), "b": stopped})
    assert [read_published(spark, scratch, name).count() for name in "ab"] == [1, 2]
    assert publish(spark, scratch, {"a": table(3)}) == 2
    assert read_published(spark, scratch, "a").count() == 3
    with pytest.raises(LookupError):
        read_published(spark, scratch, "b")


def test_a_stopped_season_job_leaves_the_earlier_reports(spark, small_dir, scratch, monkeypatch):
    reports.season_analysis(spark, small_dir, scratch, 2021)
    before = [read_published(spark, scratch, name).collect() for name in ("run_values_report", "two_k_leaders_report")]
    write, written = report_tables.write_report, []

    def stop_at_the_third(*values, **named):
        written.append(1)
        if len(written) == 3:
            raise RuntimeError("stopped halfway")
        write(*values, **named)

    monkeypatch.setattr(report_tables, "write_report", stop_at_the_third)
    with pytest.raises(RuntimeError):
        reports.season_analysis(spark, small_dir, scratch, 2022)
    after = [read_published(spark, scratch, name).collect() for name in ("run_values_report", "two_k_leaders_report")]
    assert before == after and all(before)


def test_first_and_latest_rows_of_a_pitch(spark):
    times = [(k, datetime(2021, 4, day)) for k, day in ((1, 9), (2, 5), (3, 5), (4, 9))]
    log = spark.createDataFrame(times, "fetch_id long, requested_at timestamp_ntz")
    rows = [(1, 1, 1, k, f"from {k}") for k in (1, 2, 3, 4, 4, 99)] + [(1, 1, 2, 99, "only"), (1, 1, 3, 2, None)]
    pitches = spark.createDataFrame(rows, "game_pk long, at_bat_number int, pitch_number int, fetch_id long, events string")
    found = first_and_latest_pitches(pitches, log)
    assert sorted((r.pitch_number, r.edition, r.events or "") for r in found.collect()) == [
        (1, "first", "from 2"), (1, "latest", "from 4"), (2, "first", "only"), (2, "latest", "only"),
        (3, "first", ""), (3, "latest", ""),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_season_editions_equal_their_sql(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    found = editions.season_editions(spark, folder, scratch)
    assert_same(found, duck(folder), editions.PUBLISH_SEASON_EDITIONS_SQL)
    tables = {name for row in manifest(spark, scratch).collect() for name in row.tables}
    assert tables == {f"{table}_{edition}" for table in ("run_expectancy", "run_values") for edition in ("first", "latest")}
