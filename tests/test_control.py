"""Tests for settings, the control table and quality gates."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_table
from wardflow.plans.control import ControlEntry, WatermarkRegressionError
from wardflow.queries.extract import Extract
from wardflow.settings import GateThresholds, Settings

NEW_YEAR = datetime(2026, 1, 1)


def test_settings_load_from_mapping():
    settings = Settings.from_mapping(
        {
            "root": "/lake",
            "locations": {"control": "/ops"},
            "cohort_key": ["gender"],
            "gates": {"hard": True},
        }
    )
    assert (settings.location("control"), settings.location("other")) == (
        "/ops",
        "/lake/other",
    )
    assert (settings.cohort_key, settings.gates) == (
        ("gender",),
        GateThresholds(hard=True),
    )


def test_cohort_key_must_be_subset_of_merge_key():
    with pytest.raises(ValueError, match="cohort_key"):
        Settings("/lake", merge_key=("facility_id", "gender"))


def test_upsert_replaces_only_the_matching_entry(lake):
    initial = ControlEntry(
        "t", "silver", "a", NEW_YEAR, "b1", 1, 1, NEW_YEAR, "SUCCESS", {"note": "x"}
    )
    other_entry = replace(initial, watermark_column="b")
    replacement = ControlEntry("t", "silver", "a", status="FAILED")
    for entry in (initial, other_entry, replacement):
        lake.control.put(entry)
    assert [lake.control.entry("t", "silver", column) for column in "ab"] == [
        replacement,
        other_entry,
    ]
    assert lake.control.entry("t", "silver", "c").status is None
    assert collect_sorted_rows(
        lake.control.read(), "watermark_column", "watermark_value"
    ) == [("a", None), ("b", NEW_YEAR)]


def test_applying_updates_is_idempotent(spark, lake, extract_dir):
    updates_df = Extract(spark, extract_dir).table("control_updates")
    lake.control.apply(updates_df)
    expected_df = lake.control.read()
    lake.control.apply(updates_df)
    assert_same_table(lake.control.read(), expected_df)
    assert lake.control.entry("odd", "silver", "a").total_record_count == 4


def test_watermark_advances_only_on_success(lake):
    def get_entry():
        return lake.control.entry("t", "gold", "time")

    with lake.control.track(get_entry()) as first_run:
        first_run.succeed(NEW_YEAR, 2, 2)
    with pytest.raises(WatermarkRegressionError), lake.control.track(
        get_entry()
    ) as second_run:
        assert (get_entry().status, get_entry().watermark_value) == (
            "RUNNING",
            NEW_YEAR,
        )
        second_run.require_progress(datetime(2025, 12, 31))
    assert (
        get_entry().status,
        get_entry().watermark_value,
        get_entry().total_record_count,
    ) == ("FAILED", NEW_YEAR, 2)
    assert first_run.batch_id < second_run.batch_id
