"""Park-page extraction and the factor table on pages with odd markup."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from batterbox.operators import parks
from batterbox.sources.park_json import read_factors_json, write_factors_json
from batterbox.sources.park_pages import INDEX_COLUMNS, park_page_extract


def _page(records, before="<script>var data = [{\"name_display_club\": \"Decoy\"}];</script>"):
    body = json.dumps(records)
    return (
        f"<html><head>{before}</head><body>"
        f"<div id='x' class=\"wide article-template\"><h2>t</h2>\n<script>\n var data = {body};\n"
        f" var updated = \"x\";</script><script>var data = [];</script></div></body></html>"
    )


def _rec(club, venue, base):
    return {"name_display_club": club, "venue_name": venue, "index_1b": str(base), "index_2b": str(base + 1),
            "index_3b": str(base + 2), "index_hr": f" {base + 3}", "index_bb": str(base + 4), "other": 1}


def pages(spark):
    t = dt.datetime(2024, 1, 8)
    rows = [
        (2019, "u", t, _page([_rec("Herons", "Lakeshore Dome", 90), _rec("Owls", "Owls Park", 100),
                              _rec("Owls", "Owls Park", 110)])),
        (2020, "u", t, _page([_rec("Unknown", "Lakeshore Dome", 95), _rec("Nowhere FC", "Field", 80),
                              _rec("Night Owls", "Old Owls Field", 120)])),
        (2020, "u", t, _page([_rec("Unknown", "Lakeshore Dome", 95), _rec("Nowhere FC", "Field", 80),
                              _rec("Night Owls", "Old Owls Field", 120)])),
    ]
    return spark.createDataFrame(rows, "year int, url string, fetched_at timestamp, html string")


def clubs(spark):
    return spark.createDataFrame(
        [("Herons", "HER", "Lakeshore Dome"), ("Owls", "OWL", "Owls Park"), ("Night Owls", "OWL", "Old Owls Field"),
         ("Comets", "COM", "Comets Park")],
        "club_name string, team_code string, venue_name string",
    )


def test_extract_first_script_in_article(spark):
    recs = park_page_extract(pages(spark)).orderBy("year", "pos").collect()
    assert [(r["year"], r["pos"], r["club"]) for r in recs] == [
        (2019, 0, "Herons"), (2019, 1, "Owls"), (2019, 2, "Owls"),
        (2020, 0, "Unknown"), (2020, 1, "Nowhere FC"), (2020, 2, "Night Owls"),
    ]
    assert recs[0]["index_hr"] == 93


def test_table_impute_and_audit(spark):
    records = parks.override_venue_team(parks.map_club_to_team(park_page_extract(pages(spark)), clubs(spark)))
    teams = {(r["year"], r["pos"]): r["team"] for r in records.collect()}
    assert teams[(2020, 0)] == "HER" and teams[(2020, 1)] == "INVESTIGATE" and teams[(2020, 2)] == "OWL"
    table = {(r["team"], r["year"]): r for r in parks.park_factor_table(records).collect()}
    assert table[("OWL", 2019)]["f_1b"] == 110
    years = pages(spark).select("year").distinct()
    imputed = parks.impute_park_factors(parks.park_factor_table(records), clubs(spark), years)
    rows = {(r["team"], r["year"]): r for r in imputed.collect()}
    assert len(rows) == 3 * 2
    assert rows[("COM", 2019)]["imputed"] and rows[("COM", 2019)]["f_hr"] == 100
    missing = {(r["year"], r["team"]) for r in parks.missing_teams(records, clubs(spark), years).collect()}
    assert missing == {(2019, "COM"), (2020, "COM")}
    audit = {(r["team"], r["stat"]): r for r in parks.park_coverage_audit(records, imputed, 2019, 2020).collect()}
    assert set(t for t, _ in audit) == {"INVESTIGATE"}
    assert audit[("INVESTIGATE", "HR")]["missing_years"] == [2019]
    assert audit[("INVESTIGATE", "HR")]["n_teams"] == 4


def test_attach_raises_for_unknown_park(spark):
    import pytest

    table = spark.createDataFrame([("HER", 2021, 1, 2, 3, 4, 5)],
                                  "team string, year int, f_1b int, f_2b int, f_3b int, f_hr int, f_bb int")
    rows = spark.createDataFrame([(1, "HER", 2021), (2, "OWL", 2021)], "pa_id long, home_team string, game_year int")
    with pytest.raises(Exception, match="no park factors for team OWL in year 2021"):
        parks.attach_park_factors(rows, table).collect()
    filled = {r["pa_id"]: r["park_hr"] for r in parks.attach_park_factors(rows, table, 100).collect()}
    assert filled == {1: 4, 2: 100}


def test_json_roundtrip(spark, tmp_path):
    table = spark.createDataFrame([("HER", 2021, 1, 2, 3, 4, 5), ("OWL", 2020, 6, 7, 8, 9, 10)],
                                  "team string, year int, f_1b int, f_2b int, f_3b int, f_hr int, f_bb int")
    write_factors_json(table, str(tmp_path / "doc"))
    back = sorted(tuple(r) for r in read_factors_json(spark, str(tmp_path / "doc")).collect())
    assert back == sorted(tuple(r) for r in parks.unpivot_factors(table).collect())


def _made_up_page(club: str) -> str:
    record = ", ".join(f'"{c}": "101"' for c in INDEX_COLUMNS)
    return (
        '<div class="article-template-nav"><script>var data = [1];</script></div>'
        f'<div class="x article-template"><script>var data = [{{"name_display_club": "{club}", "venue_name": "V", {record}}}];</script></div>'
    )


def test_later_page_years_and_odd_names_are_kept(spark):
    club = 'A [x]; \\"B\\"'
    pages = spark.createDataFrame([(2024, "2024-01-01", _made_up_page(club))], "year int, fetched_at string, html string")
    records = park_page_extract(pages)
    assert [(r.year, r.club, r.index_hr) for r in records.collect()] == [(2024, 'A [x]; "B"', 101)]
    clubs = spark.createDataFrame([('A [x]; "B"', "AAA"), ("C", "CCC")], "club_name string, team_code string")
    table = parks.park_factor_table(parks.map_club_to_team(records, clubs))
    complete = {(r.team, r.year): r.f_hr for r in parks.impute_park_factors(table, clubs, pages.select("year")).collect()}
    assert complete == {("AAA", 2024): 101, ("CCC", 2024): 100}


def test_page_without_records_names_its_year(spark):
    pages = spark.createDataFrame([(2011, "2012-01-01", "<html></html>")], "year int, fetched_at string, html string")
    with pytest.raises(Exception, match="page of 2011"):
        park_page_extract(pages).collect()
