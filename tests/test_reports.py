"""Tests for report behavior not covered by the SQL comparisons: consistency checks, flags and record linkage."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import make_bronze_df, make_discharge, make_df, collect_sorted_rows
from wardflow.plans import linkage
from wardflow.plans.cleansing import cleanse
from wardflow.plans.encounters import encounters
from wardflow.reports import consistency, patients, readmissions, star


def test_report_totals_must_match_within_tolerance(spark):
    def make_totals_df(*rows):
        return make_df(spark, "scope string, charges double", rows)

    consistency.assert_totals_match(
        make_totals_df(("all", 1000.9), ("all", 999.1)),
        make_totals_df(("all", 1000)),
        "scope",
    )
    for report_df in (make_totals_df(("all", 1001.1)), make_totals_df()):
        with pytest.raises(consistency.InconsistentReportError):
            consistency.assert_totals_match(
                report_df, make_totals_df(("all", 1000)), "scope"
            )


def test_correction_preserves_encounter_id_and_orphan_keys_are_detected(spark, lake):
    original_row = star.refresh_star_schema(
        lake, cleanse(make_bronze_df(spark, [make_discharge(1)])), 2026
    ).first()
    corrected_df = cleanse(
        make_bronze_df(
            spark, [make_discharge(2, day=2, gender="f", payment_typology_1="Self-Pay")]
        )
    )
    assert (
        lake.replace_table(star.FACT, star.build_fact_table(corrected_df))
        .first()
        .encounter_id
        == original_row.encounter_id
    )
    assert collect_sorted_rows(star.find_orphan_keys(lake)) == [("payer", "Self-Pay")]


def test_flags_only_patients_with_repeated_unplanned_readmissions(spark):
    stays = []
    for visit in range(4):
        stays += [
            ("returns", 2018 + visit, 1, "Emergency"),
            ("plans", 2018 + visit, 1, "Elective"),
        ]
        stays += [("pauses", 2018 + 2 * visit, 1, "Emergency")]
        stays += [(peer, 2018 + visit, visit, "Emergency") for peer in range(25)]
    columns = (
        "zip_code_3_digits",
        "discharge_year",
        "ccs_diagnosis_code",
        "type_of_admission",
    )
    row_overrides = [dict(zip(columns, map(str, stay), strict=True)) for stay in stays]
    rows = [
        make_discharge(i, total_charges=str(i), **overrides)
        for i, overrides in enumerate(row_overrides)
    ]
    flags_df = patients.readmission_flags(
        encounters(cleanse(make_bronze_df(spark, rows)))
    )
    readmitted = collect_sorted_rows(
        flags_df.filter("readmissions > 0 OR flagged"),
        "patient_surrogate_id",
        "readmissions",
        "flagged",
    )
    assert readmitted == [("70+_Female_White_Unknown_returns", 3, True)]


def test_check_breakdowns_rejects_altered_or_missing_breakdown(spark):
    encounters_df = encounters(
        cleanse(
            make_bronze_df(spark, [make_discharge(1), make_discharge(2, race="Other")])
        )
    )
    breakdowns_df = consistency.compute_breakdowns(encounters_df, 2020)
    for invalid_df in (
        breakdowns_df.withColumn("charges", F.col("charges") * 1.002),
        breakdowns_df.filter("dimension <> 'race'"),
    ):
        with pytest.raises(consistency.InconsistentReportError):
            consistency.check_breakdowns(invalid_df, encounters_df, 2020)


def test_linkage_is_transitive_but_does_not_merge_households_or_namesakes(spark):
    # All names and numbers are synthetic. The first value is the ground-truth person ID (their first record's ID).
    labeled_rows = [
        (0, "clinical", 1, "Ada", "Quill", "1950-01-02", "10001", None, "0011"),
        (0, "billing", 1, " ADA ", "QUIL", "1950-01-02", None, "5550100001", "00-11"),
        (
            0,
            "contact",
            7,
            "Ada",
            "Marsh",
            "1950-01-02",
            "ZZ 20002",
            "555-010-0001",
            "N/A",
        ),
        (0, "contact", 7, "A.", "Marsh", None, "ZZ 30003", "none", None),
        (
            4,
            "clinical",
            2,
            "Bo",
            "Quill",
            "1950-01-02",
            "10001",
            "(555) 010-0001",
            "0011",
        ),
        (4, "billing", 2, "BO", "QUILL", "1905-01-02", "10001", "5550100001", "00-11"),
        (
            6,
            "billing",
            7,
            "Ada",
            "Quill",
            "1950-01-02",
            "40004",
            "+44 555 010 0001",
            "N/A",
        ),
        (7, "contact", None, "Cy", "North", "1900-01-01", "10001", None, None),
        (8, "contact", None, "Cy", "North", "1900-01-01", "10001", None, None),
        (9, "clinical", 3, "Unknown", "Quill", "1980-01-01", "10001", None, None),
        (10, "clinical", 4, "Unknown", "Quill", "1980-01-01", "10001", None, None),
        *[
            (
                11 + n,
                "billing",
                11 + n,
                "Di",
                f"Fam{'x' * n}",
                "1970-01-01",
                None,
                "555 0000",
                None,
            )
            for n in range(9)
        ],
    ]
    schema = """
        record_id bigint, updated_at int, truth bigint, source_system string, local_id bigint, given_name string,
        family_name string, birth_date date, zip_code string, phone string, insurance_number string
    """
    linked_df = linkage.assign_person_ids(
        make_df(spark, schema, [(i, i, *row) for i, row in enumerate(labeled_rows)] * 2)
    )
    assert collect_sorted_rows(linked_df, "truth", "person_id") == [
        (row[0], row[0]) for row in labeled_rows
    ]
    person_df = (
        linkage.merge_person_records(linked_df)
        .filter("person_id = 0")
        .drop("birth_date")
    )
    source_systems = ["billing", "clinical", "contact"]
    assert collect_sorted_rows(person_df) == [
        (0, 4, 3, source_systems, "ada", "marsh", "30003", "5550100001", "0011", 3)
    ]


def test_name_variants_do_not_mark_identifier_as_placeholder(spark):
    # All names and numbers are synthetic. Ada has many typos, Bo has many name changes, and each Cy is a different person.
    spelling_variants = [
        "Quill",
        "Quill",
        "Quil",
        "Qill",
        "Uill",
        "Qiull",
        "Quell",
        "Quilt",
        "Quiill",
        "Qwill",
        "Squill",
    ]
    family_names = [
        "Ash",
        "Birch",
        "Cedar",
        "Elm",
        "Fir",
        "Hazel",
        "Maple",
        "Oak",
        "Pine",
        "Rowan",
    ]
    people = [
        ("Ada", name, "1950-01-02", None, "5550100001", None)
        for name in spelling_variants
    ]
    people += [
        ("Bo", name, "1960-03-04", "10001", None, "0022") for name in family_names
    ]
    people += [
        ("Cy", name, f"197{n // 2}-05-06", None, "5550000", None)
        for n, name in enumerate(family_names)
    ]
    schema = """
        record_id bigint, updated_at int, local_id bigint, source_system string, given_name string,
        family_name string, birth_date date, zip_code string, phone string, insurance_number string
    """
    records_df = make_df(
        spark,
        schema,
        [(i, i, i, "billing", *person) for i, person in enumerate(people)],
    )
    merged_df = linkage.merge_person_records(linkage.assign_person_ids(records_df))
    assert collect_sorted_rows(
        merged_df, "given_name", "source_records", "phone", "insurance_number"
    ) == [
        ("ada", 11, "5550100001", None),
        ("bo", 10, None, "0022"),
        *[("cy", 1, None, None)] * 10,
    ]


def test_readmissions_include_only_unplanned_admissions_within_30_days(spark):
    stays = [
        (1, "2025-01-01", "2025-01-05", "Emergency"),
        (1, "2025-01-05", "2025-01-10", "Urgent"),
        (1, "2025-02-09", "2025-02-09", "Emergency"),
        (1, "2025-02-12", "2025-02-14", "Elective"),
        (1, "2025-02-20", "2025-02-28", "Urgent"),
        (1, "2025-03-31", "2025-04-02", "Emergency"),
        (2, "2025-01-06", "2025-01-07", "Emergency"),
    ]
    df = make_df(
        spark,
        "person_id int, admission_date date, discharge_date date, type_of_admission string",
        stays,
    )
    actual = collect_sorted_rows(readmissions.count_readmissions_per_person(df))
    assert actual == [
        (1, 6, 2, 1 / 3, date(2025, 2, 20), True),
        (2, 1, 0, 0, None, False),
    ]
