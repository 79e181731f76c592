"""Exchange formats and the stored PA table: round trips and merge semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from batterbox.operators.prepare import prepare_plate_appearances
from batterbox.schema import PA_SCHEMA, struct_of
from batterbox.sources import extracts, pa_store

from rows import pa_frame, raw_frame


def test_csv_roundtrip_is_lossless(spark, tmp_path):
    pa = pa_frame(spark, [
        {"game_date": "2021-05-01", "batter": 1, "pitcher": 2, "events": "s", "launch_speed": 0.1 + 0.2},
        {"game_date": "2021-05-02", "batter": 1, "pitcher": 2, "events": "so", "launch_speed": None,
         "description": "", "stand": None},
        {"game_date": "2021-05-03", "batter": 1, "pitcher": 2, "events": "w", "launch_speed": 1e-300,
         "description": "a, \"quoted\" text"},
    ])
    extracts.write_csv(pa.select(*reversed(pa.columns)), str(tmp_path / "pa"))
    back = extracts.read_csv_by_header(spark, str(tmp_path / "pa"), PA_SCHEMA)
    assert back.columns == pa.columns
    assert sorted(back.collect()) == sorted(pa.collect())


def test_typed_read_names_the_bad_column(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.csv").write_text("b,a\nx,1\n")
    with pytest.raises(Exception, match="column b: cannot read 'x' as bigint"):
        extracts.read_csv_by_header(spark, str(path), struct_of("a int, b bigint")).collect()


def test_season_team_scan_skips_missing(spark, tmp_path):
    rows = raw_frame(spark, [
        {"season": 2019, "team": "HER", "game_pk": 1, "on_1b": 660271.0},
        {"season": 2019, "team": "OWL", "game_pk": 2},
        {"season": 2020, "team": "HER", "game_pk": 3},
    ])
    rows.write.partitionBy("season", "team").option("header", True).csv(str(tmp_path / "x"))
    out = extracts.scan_season_team(spark, str(tmp_path / "x"), [2019, 2021], ["HER", "COM"],
                                    struct_of("game_pk bigint, on_1b double"))
    assert [tuple(r) for r in out.collect()] == [(1, 660271.0, 2019, "HER")]


def test_union_by_name_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    out = extracts.union_extracts([a, b])
    assert out.columns == ["k", "v"] and sorted(out.collect()) == [(1, "x"), (1, "x"), (2, "y")]


T0, T1, T2 = dt.datetime(2021, 5, 2), dt.datetime(2021, 6, 1), dt.datetime(2021, 7, 1)


def test_merge_semantics(spark, tmp_path):
    path = str(tmp_path / "table")
    pa_store.ensure_pa_table(spark, path)
    pa_store.merge_plate_appearances(spark, path, raw_frame(spark, [
        {"game_pk": 1, "events": "single", "fetched_at": T1},
        {"game_pk": 2, "events": "walk", "fetched_at": T1},
        {"game_pk": 3, "events": "double", "fetched_at": T1, "game_year": 2020, "game_date": "2020-05-01"},
    ]))
    pa_store.merge_plate_appearances(spark, path, raw_frame(spark, [
        {"game_pk": 1, "events": "field_error", "fetched_at": T2},   # later: replaces
        {"game_pk": 2, "events": "strikeout", "fetched_at": T0},     # earlier: ignored
        {"game_pk": 3, "events": None, "fetched_at": T2, "game_year": 2020, "game_date": "2020-05-01"},
    ]))
    got = {r["game_pk"]: r["events"] for r in pa_store.read_pa_table(spark, path).collect()}
    assert got == {1: "e", 2: "w"}
    years = {r["game_year"] for r in pa_store.read_pa_table(spark, path).select("game_year").collect()}
    assert years == {2021}


def test_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    first = raw_frame(spark, [
        {"game_pk": 1, "events": "single", "fetched_at": T0},
        {"game_pk": 2, "events": "walk", "fetched_at": T0, "game_year": None},
    ])
    second = raw_frame(spark, [
        {"game_pk": 1, "events": "double", "fetched_at": T1},
        {"game_pk": 3, "events": "walk", "fetched_at": T1, "game_year": None},
    ])

    def events():
        return {r["game_pk"]: r["events"] for r in pa_store.read_pa_table(spark, path).collect()}

    pa_store.ensure_pa_table(spark, path)
    assert events() == {}
    pa_store.merge_plate_appearances(spark, path, first)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(pa_store, "publish_text_file", stop)
        with pytest.raises(OSError, match="stopped"):
            pa_store.merge_plate_appearances(spark, path, second)
    assert events() == {1: "s", 2: "w"}
    pa_store.merge_plate_appearances(spark, path, second)
    assert events() == {1: "d", 2: "w", 3: "w"}


def test_layers_are_folded_without_changing_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    pa_store.ensure_pa_table(spark, path)
    for i, (game, event) in enumerate([(1, "single"), (2, "walk"), (1, None), (3, "walk"), (2, "double")]):
        landed = {"game_pk": game, "events": event, "fetched_at": T0 + dt.timedelta(days=i)}
        pa_store.merge_plate_appearances(spark, path, raw_frame(spark, [landed]))
    layers = [len(one) for one in pa_store._layers_of(spark, path, None).values()]
    before = sorted(pa_store.read_versions(spark, path).collect(), key=str)
    assert layers == [5] and {(r.game_pk, r.events) for r in before} == {(1, None), (2, "d"), (3, "w")}

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(pa_store, "publish_text_file", stop)
        with pytest.raises(OSError, match="stopped"):
            pa_store.fold_layers(spark, path, 2)
    assert sorted(pa_store.read_versions(spark, path).collect(), key=str) == before
    pa_store.fold_layers(spark, path, 2)
    assert [len(one) for one in pa_store._layers_of(spark, path, None).values()] == [1]
    assert sorted(pa_store.read_versions(spark, path).collect(), key=str) == before


def test_no_task_sorts_more_of_the_table_the_more_it_scans(spark, tmp_path):
    path, coalesce = str(tmp_path / "table"), "spark.sql.adaptive.coalescePartitions.enabled"
    pa_store.ensure_pa_table(spark, path)
    spark.conf.set(coalesce, "false")
    try:
        for day in (1, 2):
            landed = [{"game_pk": i, "events": "single", "fetched_at": dt.datetime(2021, 5, day)} for i in range(200)]
            pa_store.merge_plate_appearances(spark, path, raw_frame(spark, landed).coalesce(1))
    finally:
        spark.conf.unset(coalesce)
    layers = [len(list(layer.rglob("part-*.parquet"))) for layer in (tmp_path / "table").glob("version=*")]
    assert len(layers) == 2 and min(layers) > 1
    plan = pa_store.read_versions(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange hashpartitioning")[-1]
    assert pa_store.read_pa_table(spark, path).count() == 200


def test_landing_layout(spark, tmp_path):
    rows = raw_frame(spark, [
        {"season": 2021, "team": "HER", "game_pk": i, "game_date": f"2021-05-{(i % 9) + 1:02d}"} for i in range(20)
    ] + [{"season": 2020, "team": "OWL", "game_pk": 99, "game_date": "2020-06-01"}])
    extracts.land_raw_partitions(rows, str(tmp_path / "land"), n_partitions=3)
    summary = {(r["season"], r["team"]): r for r in
               extracts.landed_partition_summary(spark, str(tmp_path / "land"), rows.schema).collect()}
    assert summary[(2021, "HER")]["n_rows"] == 20 and summary[(2021, "HER")]["max_game_date"] == "2021-05-09"
    back = spark.read.schema(rows.schema).parquet(str(tmp_path / "land"))
    assert sorted(back.select(*rows.columns).collect()) == sorted(rows.collect())
    assert back.filter(F.col("team") == "OWL").count() == 1


def test_season_team_scan_binds_reordered_files_by_name(spark, tmp_path):
    base = tmp_path / "grid"
    (base / "season=2019" / "team=HER").mkdir(parents=True)
    (base / "season=2019" / "team=OWL").mkdir(parents=True)
    (base / "season=2019" / "team=HER" / "a.csv").write_text("game_pk,on_1b\n1,2.0\n")
    (base / "season=2019" / "team=OWL" / "b.csv").write_text("on_1b,game_pk\n3.0,4\n")
    df = extracts.scan_season_team(spark, str(base), [2019], ["HER", "OWL"], struct_of("game_pk bigint, on_1b double"))
    assert sorted(map(tuple, df.collect())) == [(1, 2.0, 2019, "HER"), (4, 3.0, 2019, "OWL")]


def test_raw_extract_files_become_plate_appearances(spark, tmp_path):
    rows = raw_frame(spark, [
        {"game_pk": 1, "events": "single"}, {"game_pk": 2, "events": None}, {"game_pk": 3, "events": "walk"},
    ])
    expected = prepare_plate_appearances(rows).collect()
    table = rows.drop("season", "team", "fetched_at").toPandas()
    (tmp_path / "2021").mkdir()
    # The later file has its columns in another order and corrects an outcome of the first.
    later = table.assign(events=["single", None, "walk"])[table.columns[::-1]]
    table[:2].assign(events=["double", None]).to_csv(tmp_path / "2021" / "HER.csv", index=False)
    later.to_csv(tmp_path / "2021" / "OWL.csv", index=False)
    os.utime(tmp_path / "2021" / "HER.csv", (1e9, 1e9))
    found = extracts.plate_appearances_from_extracts(spark, str(tmp_path), [2020, 2021], ["HER", "OWL"])
    assert len(expected) == 2 and sorted(found.collect()) == sorted(expected)


def test_csv_keeps_awkward_texts(spark, tmp_path):
    texts = [" outer ", 'quo"ted"', "back\\slash\\", "line\nbreak", "", None, 'a,"b\\"', "tab\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    extracts.write_csv(rows, str(tmp_path / "odd"))
    back = extracts.read_csv_by_header(spark, str(tmp_path / "odd"), rows.schema)
    assert {r.k: r.text for r in back.collect()} == dict(enumerate(texts))
