"""Readers and writers: weekly windows, CSV archive round trip, landed batches."""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from diamondlake.schema import LANDED_PITCH_COLUMNS, LANDED_PITCH_TYPES
from diamondlake.sources import windows as W
from diamondlake.sources.csv_archive import (
    malformed_archive_values,
    read_pitches_csv,
    write_pitches_csv,
)
from diamondlake.sources.landed import read_batches, read_landed_batches, write_landed_batch


def dates_frame(spark, days):
    return spark.createDataFrame([(d,) for d in days], "game_date date")


def test_season_windows_grid(spark):
    grid = W.season_windows(dates_frame(spark, [dt.date(2021, 6, 1)])).orderBy("week").collect()
    assert len(grid) == 40
    assert (grid[0].start_date, grid[0].end_date) == (dt.date(2021, 3, 1), dt.date(2021, 3, 7))
    assert (grid[-1].start_date, grid[-1].end_date) == (dt.date(2021, 11, 29), dt.date(2021, 12, 5))
    for a, b in zip(grid, grid[1:]):
        assert b.start_date == a.end_date + dt.timedelta(days=1)


def test_assign_windows_edges(spark):
    days = [
        dt.date(2021, 3, 1), dt.date(2021, 3, 7), dt.date(2021, 3, 8), dt.date(2021, 12, 5),
        dt.date(2021, 2, 28), dt.date(2021, 12, 6), dt.date(2024, 2, 29),
    ]
    tagged = W.assign_windows(dates_frame(spark, days)).collect()
    assert {(r.game_date, r.week) for r in tagged} == {
        (dt.date(2021, 3, 1), 1), (dt.date(2021, 3, 7), 1), (dt.date(2021, 3, 8), 2),
        (dt.date(2021, 12, 5), 40),
    }


def test_window_row_counts_shows_empty_weeks(spark):
    days = [dt.date(2021, 3, 2)] * 3 + [dt.date(2021, 2, 1)]
    counts = W.window_row_counts(dates_frame(spark, days)).collect()
    assert len(counts) == 40
    assert sum(r.number_rows for r in counts) == 3
    assert [r.number_rows for r in counts if r.week == 1] == [3]


def raw_pitch_rows(spark, texts):
    """Raw pitches with only the event text varying; all values made up for the test."""
    base = {c: None for c in LANDED_PITCH_COLUMNS}
    base.update(game_pk=1, at_bat_number=1, inning=1, fetch_id=7, hc_x=0.1 + 0.2, hc_y=1e-300)
    rows = []
    for i, text in enumerate(texts):
        row = dict(base, pitch_number=i, des=text, pitch_type="" if i % 2 else "FF")
        rows.append(tuple(row[c] for c in LANDED_PITCH_COLUMNS))
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in LANDED_PITCH_TYPES.items())
    return spark.createDataFrame(rows, schema)


TRICKY_TEXTS = [
    'said "hi", then left',
    "line one\nline two",
    "  padded both sides  ",
    "comma, inside",
    "NA",
    "",
    None,
    "tab\tand \\ backslash",
]


def test_csv_archive_round_trip(spark, scratch):
    df = raw_pitch_rows(spark, TRICKY_TEXTS)
    path = os.path.join(scratch, "archive")
    write_pitches_csv(df.repartition(3), path)
    back = read_pitches_csv(spark, path).orderBy("pitch_number").collect()
    expected = [None if t in ("", "NA") else t for t in TRICKY_TEXTS]
    assert [r.des for r in back] == expected
    assert [r.pitch_type for r in back] == [None if i % 2 else "FF" for i in range(len(TRICKY_TEXTS))]
    assert back[0].hc_x == 0.1 + 0.2 and back[0].hc_y == 1e-300


def test_csv_archive_overwrites(spark, scratch):
    path = os.path.join(scratch, "archive")
    write_pitches_csv(raw_pitch_rows(spark, ["a", "b"]), path)
    write_pitches_csv(raw_pitch_rows(spark, ["c"]), path)
    assert [r.des for r in read_pitches_csv(spark, path).collect()] == ["c"]


def test_landed_batches_by_name_with_unreadable_files(spark, scratch):
    df = raw_pitch_rows(spark, TRICKY_TEXTS)
    layouts = [LANDED_PITCH_COLUMNS, list(reversed(LANDED_PITCH_COLUMNS))]
    for k, cols in enumerate(layouts):
        part = df.where(F.col("pitch_number") % 2 == k).coalesce(1)
        write_landed_batch(part, os.path.join(scratch, f"good{k}"), cols)
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    # Made-up broken downloads: a truncated gzip file and a file without a header.
    with open(os.path.join(bad, "truncated.csv.gz"), "wb") as fh:
        fh.write(gzip.compress(b"game_pk,at_bat_number\n1,2\n" * 50)[:30])
    with open(os.path.join(bad, "noheader.csv"), "w") as fh:
        fh.write("1,2,3\n")
    paths = [os.path.join(scratch, d) for d in ("good0", "good1", "bad")]
    result = read_landed_batches(spark, paths)
    got = result.rows.orderBy("pitch_number").collect()
    assert [r.des for r in got] == TRICKY_TEXTS
    assert [r.pitch_type for r in got] == [r.pitch_type for r in df.orderBy("pitch_number").collect()]
    unreadable = sorted(os.path.basename(r.path) for r in result.unreadable.collect())
    assert unreadable == ["noheader.csv", "truncated.csv.gz"]


def test_files_with_other_headers_are_read_in_one_scan(spark, scratch, capsys):
    df = raw_pitch_rows(spark, TRICKY_TEXTS)
    layouts = [LANDED_PITCH_COLUMNS, LANDED_PITCH_COLUMNS[::-1], ["note", *LANDED_PITCH_COLUMNS, "more"]]
    for k, columns in enumerate(layouts):
        part = df.where(F.col("pitch_number") % 3 == k).withColumns({"note": F.lit("of no use"), "more": F.lit(1)})
        write_landed_batch(part.coalesce(1), f"{scratch}/{k}", columns)
    result = read_landed_batches(spark, [f"{scratch}/{k}" for k in range(3)])
    assert result.rows.exceptAll(df).count() == 0 and result.rows.count() == df.count()
    assert result.malformed.count() == 0
    capsys.readouterr()
    result.rows.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1


def test_half_a_compressed_download_is_set_aside_whole(spark, small_dir, scratch):
    pitches = spark.read.parquet(f"{small_dir}/pitch_log.parquet").select(*LANDED_PITCH_COLUMNS)
    write_landed_batch(pitches.coalesce(1), os.path.join(scratch, "plain"), LANDED_PITCH_COLUMNS)
    (name,) = [f for f in os.listdir(f"{scratch}/plain") if f.endswith(".csv")]
    with open(f"{scratch}/plain/{name}", "rb") as fh:
        packed = gzip.compress(fh.read())
    os.makedirs(f"{scratch}/landed")
    with open(f"{scratch}/landed/whole.csv.gz", "wb") as fh:
        fh.write(packed)
    # Made up for the test: the same download, cut off halfway.
    with open(f"{scratch}/landed/half.csv.gz", "wb") as fh:
        fh.write(packed[: len(packed) // 2])
    result = read_landed_batches(spark, [f"{scratch}/landed"])
    assert result.rows.count() == pitches.count()
    assert [os.path.basename(r.path) for r in result.unreadable.collect()] == ["half.csv.gz"]


def test_values_that_do_not_fit_their_type_are_listed(spark, scratch):
    df = raw_pitch_rows(spark, ["a", "b", "c"]).withColumn("inning", F.col("inning").cast("string"))
    # Made up for the test: two garbled innings.
    garbled = df.withColumn("inning", F.when(F.col("pitch_number") > 0, "1st").otherwise(F.col("inning")))
    write_landed_batch(garbled.coalesce(1), f"{scratch}/csv", LANDED_PITCH_COLUMNS)
    garbled.write.parquet(f"{scratch}/parquet")
    for fmt in ("csv", "parquet"):
        batches = read_batches(spark, [f"{scratch}/{fmt}"], fmt)
        assert sorted(r.inning or 0 for r in batches.rows.collect()) == [0, 0, 1]
        assert sum(r.n_rows for r in batches.malformed.collect()) == 2
        assert {(r.column, r.value) for r in batches.malformed.collect()} == {("inning", "1st")}
        assert all(fmt in r.path for r in batches.malformed.collect())
    write_pitches_csv(garbled, f"{scratch}/archive")
    (lost,) = malformed_archive_values(spark, f"{scratch}/archive").collect()
    assert tuple(lost) == ("inning", "1st", 2)


def test_landed_batches_only_unreadable(spark, scratch):
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "junk.csv"), "w") as fh:
        fh.write("not,a,pitch,file\n")
    result = read_landed_batches(spark, [bad])
    assert result.rows.count() == 0
    assert result.rows.columns == LANDED_PITCH_COLUMNS
    assert result.unreadable.count() == 1


def test_parquet_batches_merge_schemas_and_skip_bad_files(spark, scratch):
    from diamondlake.sources.landed import read_parquet_batches

    a = spark.createDataFrame([(1, "x")], "game_pk long, events string")
    b = spark.createDataFrame([(2, 7)], "game_pk long, fetch_id long")
    a.write.parquet(os.path.join(scratch, "a"))
    b.write.parquet(os.path.join(scratch, "b"))
    bad = os.path.join(scratch, "c")
    os.makedirs(bad)
    # Made-up broken download: bytes that are not a Parquet file.
    with open(os.path.join(bad, "broken.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")
    paths = [os.path.join(scratch, d) for d in ("a", "b", "c", "never-landed")]
    got = read_parquet_batches(spark, paths).orderBy("game_pk").collect()
    assert [(r.game_pk, r.events, r.fetch_id) for r in got] == [(1, "x", None), (2, None, 7)]
    assert read_parquet_batches(spark, [os.path.join(scratch, "nothing")]).count() == 0


def test_union_batches_by_name_keeps_duplicates(spark):
    from diamondlake.sources.landed import union_batches

    a = spark.createDataFrame([(1, "x"), (1, "x")], "game_pk long, events string")
    b = spark.createDataFrame([("y", "2")], "events string, game_pk string")
    got = union_batches([a, b]).orderBy("game_pk").collect()
    assert [(r.game_pk, r.events) for r in got] == [(1, "x"), (1, "x"), (2, "y")]


def test_assign_windows_season_filter(spark):
    days = [dt.date(2021, 3, 2), dt.date(2022, 3, 2), dt.date(2022, 12, 6)]
    got = W.assign_windows(dates_frame(spark, days), seasons=[2022]).collect()
    assert [(r.season, r.week) for r in got] == [(2022, 1)]


def test_load_season_from_parquet_batches(spark, small_dir, scratch):
    pitches = spark.read.parquet(f"{small_dir}/pitch_log.parquet")
    first = pitches.where(F.col("fetch_id") % 2 == 0)
    second = pitches.where(F.col("fetch_id") % 2 == 1).select(*reversed(pitches.columns))
    first.write.parquet(os.path.join(scratch, "b1"))
    second.write.parquet(os.path.join(scratch, "b2"))
    season = W.load_season(spark, [os.path.join(scratch, "b1"), os.path.join(scratch, "b2")])
    expected = W.assign_windows(pitches)
    assert season.count() == expected.count()
    cols = ["game_pk", "at_bat_number", "pitch_number", "fetch_id", "season", "week"]
    assert season.select(*cols).exceptAll(expected.select(*cols)).count() == 0
