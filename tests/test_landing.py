"""Tests for reading many files from a landing folder. All records are synthetic."""

from tests.builders import make_discharge_csv, get_query_plan, collect_sorted_rows
from wardflow.sources import landing


def test_scan_uses_exclusion_filter_when_most_files_are_selected(
    spark, tmp_path, monkeypatch
):
    for name in ("first.csv", "second.csv", "other.csv"):
        (tmp_path / name).write_text(make_discharge_csv({}))
    plans, original_fn = [], landing.taken_in
    monkeypatch.setattr(landing, "_FEW_FILES", 1)
    monkeypatch.setattr(
        landing,
        "taken_in",
        lambda df: plans.append(get_query_plan(df)) or original_fn(df),
    )
    folder = landing.LandingFolder(spark, str(tmp_path))
    batch = folder.open(folder.listing().filter("file_name <> 'other.csv'"))
    assert set(collect_sorted_rows(batch.rows, "stored_name")) == {
        ("first.csv",),
        ("second.csv",),
    }
    assert "other.csv" in plans[0]
    assert "first.csv" not in plans[0]
