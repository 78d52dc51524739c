"""Silver layer: the latest cleansed version of each encounter, enriched with facility attributes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardflow.columns import (
    FACILITY_BUCKET,
    CATEGORICAL_COLUMN_GROUPS,
    LOADED_AT,
    MERGE_KEY,
    RECENCY_COLUMNS,
    SILVER_LOADED_AT,
    SILVER_PARTITION_COLUMNS,
)
from wardflow.functions.arithmetic import percent
from wardflow.functions.clock import timestamp_ntz_literal
from wardflow.operators.code_lists import repartition_with_encoding
from wardflow.operators.dedup import get_latest_per_key_wide
from wardflow.operators.merge import (
    WriteMetrics,
    overwrite_table,
    upsert_into,
    upsert_newer_into,
    resolve_key_columns,
)
from wardflow.operators.reshape import get_existing_columns, add_missing_columns
from wardflow.plans.cleansing import cleanse
from wardflow.plans.control import (
    SUCCESS,
    ControlEntry,
    Run,
    filter_batches_after_watermark,
    filter_after_watermark,
)
from wardflow.plans.facilities import DIRECTORY_NAME_COLUMN, enrich_with_facilities
from wardflow.plans.gates import GATE_COUNT, admit
from wardflow.plans.lakehouse import SILVER, Lakehouse
from wardflow.sources.scratch import staged
from wardflow.sources.table import Table

_PRUNING_COLUMNS = ("facility_id", "discharge_year")


def silver_rows(bronze: DataFrame, merge_key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Cleanse and deduplicate Bronze rows into Silver rows, without facility attributes or audit columns.

    Only the key columns need cleansing on every row; the rest are cleansed after deduplication.
    """
    latest_df = get_latest_per_key_wide(
        cleanse(bronze, only=merge_key), merge_key, RECENCY_COLUMNS
    )
    return cleanse(latest_df, only=set(bronze.columns) - set(merge_key))


def get_silver_control_entry(lake: Lakehouse) -> ControlEntry:
    """Return Silver's control entry. Its watermark is the latest Bronze load time that Silver has processed."""
    return lake.control.entry(SILVER, "silver", LOADED_AT)


def load_silver(
    lake: Lakehouse, bronze: DataFrame | None = None
) -> WriteMetrics | None:
    """Incrementally load Bronze rows after the watermark into Silver. The first run is a full load.

    ``bronze`` overrides the lakehouse's Bronze table. The watermark advances only after the write,
    and the write is idempotent, so an interrupted run is safe to retry. Returns None if there is
    no new data.
    """
    control_entry = get_silver_control_entry(lake)
    is_initial_load = not lake.silver.exists()
    watermark = None if is_initial_load else control_entry.watermark_value
    if bronze is None:
        bronze = filter_batches_after_watermark(
            lake.bronze.read(), "bronze_batch_id", LOADED_AT, watermark
        )
    batch_df = cleanse(
        filter_after_watermark(bronze, LOADED_AT, watermark), lake.settings.cleansing
    )
    if not is_initial_load and control_entry.status == SUCCESS and batch_df.isEmpty():
        return None

    with lake.control.track(control_entry) as run:
        resolve_key_columns(batch_df, lake.settings.merge_key)
        gate_result = admit(lake, batch_df, run.batch_id)
        write_metrics = merge_batch(lake, gate_result.rows, run)
        loaded_count, coverage_pct = _get_load_metrics_since(
            lake.silver.read(), watermark
        )
        gates_passed = min(
            (verdict.gates_passed for verdict in gate_result.verdicts),
            default=GATE_COUNT,
        )
        run.succeed(
            max(
                (verdict.loaded_until for verdict in gate_result.verdicts),
                default=watermark,
            ),
            loaded_count,
            write_metrics.final_rows,
            gates_passed=f"{gates_passed}/{GATE_COUNT}",
            rows_set_aside=sum(verdict.total_rows for verdict in gate_result.verdicts)
            - gate_result.count
            or None,
            duplicates_removed=gate_result.count - loaded_count,
            facility_coverage_pct=f"{coverage_pct:.1f}",
        )
    return write_metrics


def merge_batch(lake: Lakehouse, cleansed_df: DataFrame, run: Run) -> WriteMetrics:
    """Deduplicate cleansed rows by encounter, add facility attributes and audit columns, and upsert into Silver."""
    key_columns = resolve_key_columns(cleansed_df, lake.settings.merge_key)
    audit_columns = {
        SILVER_LOADED_AT: timestamp_ntz_literal(run.started_at),
        "silver_batch_id": F.lit(run.batch_id),
        "source_system": F.lit(lake.settings.source_system),
    }
    enriched_df = enrich_with_facilities(
        deduplicate_and_repartition(lake, cleansed_df, key_columns), lake.facilities()
    ).withColumns(audit_columns)
    return upsert_latest(lake.silver, enriched_df, key_columns)


def deduplicate_and_repartition(
    lake: Lakehouse, cleansed_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, repartitioned by Silver partition and sorted by facility within each.

    Large partitions are split across tasks. This runs before facility enrichment widens the rows,
    so the write needs no further shuffle or sort.
    """
    latest_df = add_missing_columns(
        get_latest_per_key_wide(cleansed_df, key_columns, RECENCY_COLUMNS),
        {"replaced_record_id": "bigint"},
    )
    facility_column = get_existing_columns(latest_df, ["facility_id", *key_columns])[0]
    load_day = F.col(LOADED_AT).cast("date")
    max_daily_rows = (
        cleansed_df.groupBy(load_day)
        .count()
        .selectExpr("zeroifnull(max(count))")
        .first()[0]
    )
    partition_columns = {
        "load_day": load_day,
        FACILITY_BUCKET: lake.facility_bucket(facility_column, max_daily_rows),
    }
    return repartition_with_encoding(
        latest_df.withColumns(partition_columns),
        SILVER_PARTITION_COLUMNS,
        CATEGORICAL_COLUMN_GROUPS,
        sort_by=facility_column,
    )


def upsert_latest(
    table: Table, df: DataFrame, key_columns: Sequence[str]
) -> WriteMetrics:
    """Upsert the output of ``deduplicate_and_repartition``, replacing existing rows only with newer versions."""
    if not table.exists():
        return overwrite_table(table, df)
    with staged(df) as source_df:
        return upsert_newer_into(
            table,
            source_df,
            key_columns,
            RECENCY_COLUMNS,
            [name for name in _PRUNING_COLUMNS if name in key_columns],
        )


def merge_on_equal_keys(
    table: Table, cleansed_df: DataFrame, key_columns: Sequence[str]
) -> tuple[WriteMetrics, int]:
    """Upsert with the semantics of SQL MERGE on ``=``, for tables that contain duplicate keys.

    Keys containing a null never match, and every matched row is overwritten. Returns the write
    metrics and the number of source rows dropped by deduplication.
    """
    key_columns = resolve_key_columns(cleansed_df, key_columns)
    with staged(
        get_latest_per_key_wide(cleansed_df, key_columns, RECENCY_COLUMNS)
    ) as source_df:
        return (
            upsert_into(table, source_df, key_columns, nulls_match=False),
            cleansed_df.count() - source_df.count(),
        )


def _get_load_metrics_since(silver_df: DataFrame, watermark: datetime | None) -> Row:
    """Return the number of rows loaded after the watermark and the percentage of them with a facility name."""
    if watermark is not None:
        pruned_df = silver_df.filter(
            F.col("load_day") >= timestamp_ntz_literal(watermark).cast("date")
        )
        silver_df = filter_after_watermark(pruned_df, LOADED_AT, watermark)
    return silver_df.agg(
        F.count("*"), percent(F.count(DIRECTORY_NAME_COLUMN), F.count("*"))
    ).first()
