"""Star schema: an encounter-grain fact table and its five dimension tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.columns import (
    AMOUNT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    EARLIEST_YEAR,
    LOADED_AT,
    MERGE_KEY,
    RECENCY_COLUMNS,
    RECORD_ID,
)
from wardflow.functions.arithmetic import percent, total
from wardflow.functions.clinical import coalesce_unknown
from wardflow.functions.keys import patient_id, stable_id
from wardflow.functions.parsing import whole_number
from wardflow.functions.picks import last_non_null
from wardflow.operators.joins import prepare_lookup, join_on
from wardflow.operators.ranking import window_total
from wardflow.operators.reshape import unpivot_dimensions, explode_variants
from wardflow.plans.lakehouse import Lakehouse
from wardflow.sources.scratch import pin

FACT = "fact_encounter"
LABELLED_DIMENSIONS = ("diagnosis", "payer", "facility")
_MEMBER_ATTRIBUTES = ("label", "label_variants", "encounters")

# Dimension name -> (foreign key in the fact table, primary key in the dimension table).
DIMENSION_KEYS = {
    "diagnosis": ("diagnosis_code", "diagnosis_code"),
    "payer": ("payer", "payer"),
    "facility": ("facility_id", "facility_id"),
    "patient": ("patient_demographic_id", "patient_demographic_id"),
    "date": ("load_date", "calendar_date"),
}

# Silver columns required by the drilldown and by the full star schema, respectively.
DRILLDOWN_COLUMNS = (
    *RECENCY_COLUMNS,
    "facility_id",
    "facility_name",
    "ccs_diagnosis_code",
    "ccs_diagnosis_description",
    "payment_typology_1",
    "total_charges",
    "total_costs",
)
SOURCE_COLUMNS = tuple(
    dict.fromkeys([*DRILLDOWN_COLUMNS, *MERGE_KEY, "patient_disposition"])
)


class OrphanKeysError(RuntimeError):
    """Raised when the fact table references keys that are missing from a dimension."""


def build_fact_table(
    silver: DataFrame, merge_key: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Build one fact row per encounter. Its ID depends only on the merge key, so it is stable across corrections."""
    return silver.select(
        RECORD_ID,
        stable_id(merge_key).alias("encounter_id"),
        "facility_id",
        _diagnosis_key(),
        _payer_key(),
        stable_id(DEMOGRAPHIC_COLUMNS).alias("patient_demographic_id"),
        whole_number("discharge_year").alias("discharge_year"),
        F.col(LOADED_AT).cast("date").alias("load_date"),
        F.col("total_charges").alias("charges"),
        F.col("total_costs").alias("costs"),
        "length_of_stay",
        F.col("patient_disposition").alias("discharge_status"),
    )


def members(
    silver: DataFrame, dimensions: Sequence[str] = LABELLED_DIMENSIONS
) -> DataFrame:
    """Extract the members of labelled dimensions in a single pass, each with its latest non-null label."""
    source_columns = {
        "diagnosis": (
            _diagnosis_key().cast("string"),
            F.col("ccs_diagnosis_description"),
        ),
        "payer": (_payer_key(), _payer_key()),
        "facility": (F.col("facility_id"), F.col("facility_name")),
    }
    member_exprs = [
        {"dimension": F.lit(name), "member_key": key, "label": label}
        for name, (key, label) in source_columns.items()
        if name in dimensions
    ]
    label_counts = (
        silver.select(*RECENCY_COLUMNS, explode_variants(member_exprs))
        .filter(F.isnotnull("member_key"))
        .groupBy("dimension", "member_key", "label", LOADED_AT)
        .agg(F.count("*").alias("encounters"), F.max(RECORD_ID).alias(RECORD_ID))
    )
    return label_counts.groupBy("dimension", "member_key").agg(
        last_non_null(F.col("label"), RECENCY_COLUMNS).alias("label"),
        F.count_distinct("label").alias("label_variants"),
        F.sum("encounters").alias("encounters"),
    )


def patients(silver: DataFrame) -> DataFrame:
    """Build one row per demographic group, with a unique key and the number of groups sharing its readable ID."""
    groups = silver.groupBy(*DEMOGRAPHIC_COLUMNS).agg(F.count("*").alias("encounters"))
    return groups.select(
        stable_id(DEMOGRAPHIC_COLUMNS).alias("patient_demographic_id"),
        *DEMOGRAPHIC_COLUMNS,
        patient_id().alias("patient_surrogate_id"),
        F.count("*")
        .over(Window.partitionBy(patient_id()))
        .alias("sharing_combinations"),
        "encounters",
    )


def build_date_dimension(discharges: DataFrame, current_year: int) -> DataFrame:
    """Build one row per day, with its loaded row count, for all years spanned by loads and valid discharge years."""
    year = whole_number("discharge_year")
    valid_year = F.when(year.between(EARLIEST_YEAR, current_year), year)
    load_counts = pin(
        discharges.groupBy(
            F.col(LOADED_AT).cast("date").alias("calendar_date"), "discharge_year"
        ).count()
    )

    years = load_counts.select(
        F.explode(F.array(F.year("calendar_date"), valid_year)).alias("year")
    )
    year_range = years.agg(
        F.sequence(F.min("year"), F.max("year")).alias("years")
    ).select(F.explode("years").alias("year"))
    dates = year_range.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS calendar_date"
    )
    grouped_by_date = dates.unionByName(load_counts, allowMissingColumns=True).groupBy(
        "calendar_date"
    )
    return grouped_by_date.agg(
        F.year("calendar_date").alias("calendar_year"),
        F.quarter("calendar_date").alias("calendar_quarter"),
        F.month("calendar_date").alias("calendar_month"),
        (F.weekday("calendar_date") + 1).alias("iso_weekday"),
        F.zeroifnull(F.sum("count")).alias("rows_loaded"),
    )


def refresh_labelled_dimensions(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Create or replace the diagnosis, payer and facility dimensions, and return their members."""
    lake.replace_tables(_build_labelled_dimensions(silver))
    return _read_dimension_members(lake, LABELLED_DIMENSIONS, _MEMBER_ATTRIBUTES)


def refresh_star_schema(
    lake: Lakehouse, silver: DataFrame, current_year: int
) -> DataFrame:
    """Create or replace the dimensions and then the fact table from persisted Silver rows. Return the fact table.

    Raises ``OrphanKeysError`` if a foreign key has no matching dimension row.
    """
    other_dimensions = {
        "dim_patient": patients(silver),
        "dim_date": build_date_dimension(silver, current_year),
    }
    lake.replace_tables(_build_labelled_dimensions(silver) | other_dimensions)
    facts = lake.replace_table(FACT, build_fact_table(silver, lake.settings.merge_key))
    orphan = find_orphan_keys(lake).first()
    if orphan is not None:
        raise OrphanKeysError(
            f"dim_{orphan.dimension} has no row for {orphan.member_key!r}"
        )
    return facts


def find_orphan_keys(lake: Lakehouse) -> DataFrame:
    """Return the ``dimension`` and ``member_key`` of each non-null foreign key with no matching dimension row."""
    columns = {
        dimension: fact_key for dimension, (fact_key, _) in DIMENSION_KEYS.items()
    }
    fact_keys = (
        lake.table(FACT)
        .read()
        .select(unpivot_dimensions(columns))
        .toDF("dimension", "member_key")
        .dropna()
        .distinct()
    )
    return fact_keys.join(
        _read_dimension_members(lake, list(DIMENSION_KEYS)),
        ["dimension", "member_key"],
        "left_anti",
    )


def build_payer_mix_drilldown(silver: DataFrame) -> DataFrame:
    """Compute the payer mix by facility and diagnosis, with dimension labels. ``silver`` should be persisted or pinned."""
    group_key = ["facility_id", "diagnosis_code"]
    labels = prepare_lookup(members(silver, ["diagnosis", "facility"]))
    payer_totals = silver.groupBy("facility_id", _diagnosis_key(), _payer_key()).agg(
        F.count("*").alias("encounters"),
        *[total(amount).alias(amount) for amount in AMOUNT_COLUMNS],
    )
    shares = payer_totals.withColumn(
        "share_pct", percent("encounters", window_total("encounters", group_key))
    )

    def join_label(
        df: DataFrame, dimension: str, join_key: Column, output_column: str
    ) -> DataFrame:
        lookup = labels.filter(F.col("dimension") == dimension).select(
            "member_key", F.col("label").alias(output_column)
        )
        return join_on(
            df.withColumn("member_key", join_key), lookup, ["member_key"], "left"
        )

    with_facility = join_label(
        shares, "facility", F.col("facility_id"), "facility_name"
    )
    with_labels = join_label(
        with_facility, "diagnosis", F.col("diagnosis_code").cast("string"), "diagnosis"
    )
    return with_labels.select(
        *group_key,
        "payer",
        "facility_name",
        "diagnosis",
        "encounters",
        "total_charges",
        "total_costs",
        "share_pct",
    )


def _build_labelled_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    all_members = pin(members(silver))

    def build_dimension(dimension: str) -> DataFrame:
        key = (
            F.col("member_key")
            .try_cast("int" if dimension == "diagnosis" else "string")
            .alias(DIMENSION_KEYS[dimension][1])
        )
        return all_members.filter(F.col("dimension") == dimension).select(
            key, *_MEMBER_ATTRIBUTES
        )

    return {
        f"dim_{dimension}": build_dimension(dimension)
        for dimension in LABELLED_DIMENSIONS
    }


def _diagnosis_key() -> Column:
    return whole_number("ccs_diagnosis_code").alias("diagnosis_code")


def _payer_key() -> Column:
    return coalesce_unknown("payment_typology_1").alias("payer")


def _read_dimension_members(
    lake: Lakehouse, dimensions: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    tables = [
        lake.table(f"dim_{name}")
        .read()
        .select(
            F.lit(name).alias("dimension"),
            F.col(DIMENSION_KEYS[name][1]).cast("string").alias("member_key"),
            *columns,
        )
        for name in dimensions
    ]
    return reduce(DataFrame.union, tables)
