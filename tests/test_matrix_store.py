"""A refreshed feature matrix equals a full rebuild, and rows that no correction reaches stay as stored."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from batterbox.plans import matrix_store
from batterbox.plans.common import plate_appearances
from batterbox.plans.jobs import complete_park_factors
from batterbox.session import materialize
from batterbox.sources.pa_store import read_years
from batterbox.sources.tables import read_table


def _frame(spark, path, schema):
    return read_years(spark, path, schema).toPandas().set_index("pa_id").sort_index()


def test_refresh_equals_rebuild(spark, small_dir, tmp_path):
    after = materialize(spark, plate_appearances(spark, small_dir), "pas")
    # Made-up history of the table: some PAs missing, some extra, some with another outcome, batter or day.
    case = F.pmod(F.xxhash64("pa_id"), F.lit(120))
    before = after.where(case != 0).withColumns({
        "events": F.when(case == 1, "hr").otherwise(F.col("events")),
        "batter": F.when(case == 2, F.col("pitcher")).otherwise(F.col("batter")),
        "game_date": F.when(case == 3, F.date_add("game_date", -400)).otherwise(F.col("game_date")),
        "pa_id": F.when(case == 4, -F.col("pa_id")).otherwise(F.col("pa_id")),
    })
    before = materialize(spark, before, "earlier_pas")
    calendar = read_table(spark, small_dir, "season_calendar")
    parks = materialize(spark, complete_park_factors(spark, small_dir), "parks")
    refreshed, rebuilt = str(tmp_path / "refreshed"), str(tmp_path / "rebuilt")
    matrix_store.store_feature_matrix(spark, refreshed, before, calendar, parks)
    schema = matrix_store.features_of(after, after, calendar, parks).schema
    stored = _frame(spark, refreshed, schema)
    listed = matrix_store.refresh_feature_matrix(spark, refreshed, before, after, calendar, parks).toPandas().set_index("pa_id")
    matrix_store.store_feature_matrix(spark, rebuilt, after, calendar, parks)
    found, wanted = _frame(spark, refreshed, schema), _frame(spark, rebuilt, schema)

    assert found.index.equals(wanted.index) and list(found.columns) == list(wanted.columns)
    assert np.allclose(found.to_numpy(float), wanted.to_numpy(float), atol=1e-9, equal_nan=True)
    assert set(listed["state"]) == {"added", "removed", "recomputed"} and listed.index.is_unique
    others = found.index.difference(listed.index)
    assert 0 < len(others) and found.loc[others].equals(stored.loc[others])
    again = matrix_store.refresh_feature_matrix(spark, refreshed, after, after, calendar, parks)
    assert again.isEmpty() and _frame(spark, refreshed, schema).equals(found)
