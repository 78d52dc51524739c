"""Tests for the built-in jobs on an extract with edge-case rows, using SQL or brute-force reference implementations."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from importlib.resources import files

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.job_runs import started
from wardflow.columns import (
    BRONZE_AUDIT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    DISCHARGE_COLUMNS,
)
from wardflow.plans.facilities import ATTRIBUTE_TYPES
from wardflow.queries import (
    bronze,
    control,
    dashboards,
    gold,
    marts,
    models,
    patients,
    silver,
)
from wardflow.queries.statements import with_layer_ctes


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def results(request, spark, extract_dir):
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    with started(
        spark, dict.fromkeys(test.callspec.params["job"] for test in tests), extract_dir
    ) as futures:
        yield futures


@pytest.fixture
def result(results, job):
    return results[job].result()


@pytest.fixture
def ask(extract_dir):
    """Return a function that runs SQL against the extract with the layer CTEs in scope."""
    return lambda query, **options: run_sql(
        extract_dir, with_layer_ctes(query, **options)
    )


@parametrize_jobs(silver.silver_full_load)
def test_silver_full_load_returns_latest_enriched_records(result, ask):
    columns = ["record_id", *DISCHARGE_COLUMNS, *ATTRIBUTE_TYPES, *BRONZE_AUDIT_COLUMNS]
    expected = ask(
        f"SELECT {', '.join(columns)} FROM silver LEFT JOIN directory ON facility_id = listed_id"
    )
    assert_same_table(result.select(columns), expected)
    (batch_id,) = set(result["silver_batch_id"].to_pylist())
    assert re.fullmatch(r"silver_batch_\d{8}_\d{6}", batch_id)
    assert result["silver_load_timestamp"].null_count == 0


@parametrize_jobs(marts.dim_patient)
def test_demographic_keys_are_unique_when_readable_ids_collide(result, ask):
    expected = ask(f"""
        SELECT {', '.join(DEMOGRAPHIC_COLUMNS)}, patient_id AS patient_surrogate_id,
            count(*) OVER (PARTITION BY patient_id) AS sharing_combinations, count(*) AS encounters
        FROM silver GROUP BY {', '.join(DEMOGRAPHIC_COLUMNS)}, patient_id
    """)
    assert_same_table(result.drop_columns("patient_demographic_id"), expected)
    assert max(result["sharing_combinations"].to_pylist()) > 1
    assert len(result["patient_demographic_id"].drop_null().unique()) == result.num_rows


@parametrize_jobs(marts.fact_encounter)
def test_facts_have_one_id_per_encounter_and_per_demographic_group(result, ask):
    expected = ask(f"""
        SELECT record_id, facility_id, diagnosis_code, payer, year AS discharge_year,
            bronze_load_timestamp::DATE AS load_date, total_charges AS charges, total_costs AS costs, length_of_stay,
            patient_disposition AS discharge_status, to_json([{', '.join(DEMOGRAPHIC_COLUMNS)}]) AS demographics
        FROM silver ORDER BY record_id
    """)
    assert_same_table(
        result.select(expected.column_names[:-1]), expected.drop_columns("demographics")
    )
    assert len(result["encounter_id"].drop_null().unique()) == result.num_rows
    ids = result.sort_by("record_id")["patient_demographic_id"].to_pylist()
    groups = expected["demographics"].to_pylist()
    assert len(set(ids)) == len(set(groups)) == len(set(zip(ids, groups, strict=True)))


@parametrize_jobs(patients.linked_record_clusters)
def test_clusters_match_breadth_first_search(result, ask):
    records = ask("""
        SELECT DISTINCT record_id, bronze_load_timestamp, 'm' || to_json(merge_key), 'b' || to_json(bill_key) FROM keyed
    """)
    keys_by_id = {}
    ids_by_key = defaultdict(set)
    load_times = {}
    for record_id, load_time, *keys in zip(*records.to_pydict().values(), strict=True):
        keys_by_id[record_id], load_times[record_id] = keys, load_time
        for key in keys:
            ids_by_key[key].add(record_id)

    def find_cluster(record_id):
        members, frontier = set(), {record_id}
        while frontier:
            members |= frontier
            frontier = {
                other
                for member in frontier
                for key in keys_by_id[member]
                for other in ids_by_key[key]
            } - members
        return (
            record_id,
            min(members),
            len(members),
            max(members, key=lambda member: (load_times[member], member)),
        )

    assert sorted(zip(*result.to_pydict().values(), strict=True)) == sorted(
        map(find_cluster, keys_by_id)
    )
    assert max(result["cluster_size"].to_pylist()) > 3


@parametrize_jobs(patients.cross_system_patient_linkage)
def test_every_record_and_account_belongs_to_exactly_one_person(result, ask):
    (expected,) = ask("""
        SELECT count(DISTINCT record_id) AS source_records,
            count(DISTINCT (source_system, local_id)) FILTER (local_id IS NOT NULL) AS accounts
        FROM person_records
    """).to_pylist()
    assert {name: sum(result[name].to_pylist()) for name in expected} == expected
    assert len(result["person_id"].unique()) == result.num_rows < expected["accounts"]


@parametrize_jobs(dashboards.approx_distinct_counts)
def test_approx_distinct_counts_are_within_five_percent(result, ask):
    exact = ask("""
        SELECT if(grouping(health_service_area) = 1, 'all', 'area') AS scope, health_service_area AS service_area,
            count(*) AS total_rows, count(DISTINCT patient_id) AS approx_patients,
            count(DISTINCT diagnosis_code) AS approx_diagnoses, count(DISTINCT merge_key) AS approx_encounters
        FROM keyed GROUP BY ROLLUP (health_service_area)
    """)
    order = [("scope", "ascending"), ("service_area", "ascending")]
    for actual, expected in zip(
        result.sort_by(order).to_pylist(), exact.sort_by(order).to_pylist(), strict=True
    ):
        estimates = {
            name: pytest.approx(expected[name], rel=0.05)
            for name in expected
            if name.startswith("approx_")
        }
        assert actual == expected | estimates


@parametrize_jobs(dashboards.approx_amount_percentiles)
def test_approx_percentiles_are_input_values_within_rank_tolerance(result, ask):
    groups = ask("""
        SELECT measure, severity_code, payer, list(value ORDER BY value)
        FROM (SELECT severity_code, payer, total_charges AS charges, total_costs AS costs, length_of_stay AS stay
              FROM silver)
        UNPIVOT (value FOR measure IN (charges, costs, stay)) GROUP BY ALL
    """)
    values_by_group = {
        tuple(key): values
        for *key, values in zip(*groups.to_pydict().values(), strict=True)
    }
    assert result.num_rows == len(values_by_group)
    for row in result.to_pylist():
        values = values_by_group[row["measure"], row["severity_code"], row["payer"]]
        assert row["value_count"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in values
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.005) * len(values) - 1
            )
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.005) * len(values) + 1
            )


@parametrize_jobs(models.cost_driver_model)
def test_predicts_positive_cost_for_every_new_encounter(result, ask):
    expected = ask(
        "SELECT record_id, total_costs AS actual_costs FROM silver WHERE is_new"
    )
    assert_same_table(result.drop_columns("predicted_costs"), expected)
    assert all(
        0 < cost < float("inf") for cost in result["predicted_costs"].to_pylist()
    )


@parametrize_jobs(models.mortality_risk_model)
def test_predicts_mortality_probability_for_every_new_encounter(result, ask):
    expected = ask(
        "SELECT record_id, (patient_disposition = 'Expired') IS TRUE AS expired FROM silver WHERE is_new"
    )
    assert_same_table(result.drop_columns("risk"), expected)
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())
