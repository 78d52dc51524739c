"""Record linkage: identify records that refer to the same encounter or person."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.columns import MERGE_KEY, RECENCY_COLUMNS, RECORD_ID
from wardflow.functions.keys import fingerprint
from wardflow.functions.picks import last_non_null
from wardflow.operators.components import link_by_shared_values
from wardflow.operators.joins import join_lookup, join_on
from wardflow.plans.encounters import BILL_KEY, to_gold_schema
from wardflow.sources.scratch import pin

PERSON_ATTRIBUTES = (
    "given_name",
    "family_name",
    "birth_date",
    "zip_code",
    "phone",
    "insurance_number",
)

# Family names sharing a phone or insurance number count as one if their records match on any of these composite keys.
_SAME_PERSON_KEYS = (
    ("source_system", "local_id"),
    ("given_name", "birth_date", "zip_code"),
    ("given_name", "birth_date", "phone", "insurance_number"),
)


@dataclass(frozen=True)
class PersonMatchRules:
    """Rules for matching person records across source systems.

    matches: composite match keys. Records are linked if all normalized columns of any key are equal.
        Households share family name, address, phone and insurance, and twins also share a birth date, so
        every attribute-based key includes the given name. Each also includes a numeric field to
        distinguish people with the same name.
    max_families: a phone or insurance number shared by more family names than this is treated as a
        switchboard number or placeholder. Typos of a more frequent name and a person's aliases do not count.
    unknown_names, unknown_birth_date: placeholders entered for unknown values. Initials are also treated as missing.
    """

    matches: tuple[tuple[str, ...], ...] = (
        ("source_system", "local_id"),
        ("given_name", "birth_date", "insurance_number"),
        ("given_name", "birth_date", "phone"),
        ("given_name", "family_name", "birth_date", "zip_code"),
        ("given_name", "family_name", "phone", "insurance_number"),
    )
    max_families: int = 8
    unknown_names: tuple[str, ...] = ("unknown",)
    unknown_birth_date: date = date(1900, 1, 1)


def cluster_encounters(cleansed_df: DataFrame) -> DataFrame:
    """Assign each record to a cluster containing all versions of its encounter.

    Amount corrections preserve the merge key and zip code corrections preserve the bill key, so
    versions are linked transitively on either key. The cluster ID is the smallest record ID, and
    the latest record is the survivor.
    """
    keyed_df = to_gold_schema(
        cleansed_df.withColumn("encounter", fingerprint(MERGE_KEY))
    )
    records_df = pin(
        keyed_df.select(
            *RECENCY_COLUMNS, "encounter", fingerprint(BILL_KEY).alias("bill")
        ).distinct()
    )
    components_df = link_by_shared_values(records_df, RECORD_ID, ["encounter", "bill"])

    labelled_df = join_on(
        records_df.select(*RECENCY_COLUMNS), components_df, [RECORD_ID], "left"
    )
    labelled_df = pin(
        labelled_df.withColumn("component", F.coalesce("component", RECORD_ID))
    )
    clusters_df = labelled_df.groupBy("component").agg(
        F.min(RECORD_ID).alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.max(F.struct(*RECENCY_COLUMNS))[RECORD_ID].alias("survivor_id"),
    )
    return join_lookup(
        labelled_df, clusters_df.filter("cluster_size > 1"), ["component"]
    ).select(
        RECORD_ID,
        F.coalesce("cluster_id", RECORD_ID).alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.coalesce("survivor_id", RECORD_ID).alias("survivor_id"),
    )


def assign_person_ids(
    records_df: DataFrame, rules: PersonMatchRules = PersonMatchRules()
) -> DataFrame:
    """Return distinct records with normalized attributes and a ``person_id``, the person's smallest record ID.

    Matching is transitive, so a person's records stay linked across address and name changes.
    Non-identifying values are set to null, and nulls never match.
    """
    normalized_df = pin(
        _nullify_placeholders(
            pin(_normalize_attributes(records_df.distinct(), rules)), rules.max_families
        )
    )
    match_keys = {
        f"match_{index}": _match_key(columns)
        for index, columns in enumerate(rules.matches)
    }
    components_df = link_by_shared_values(
        normalized_df.withColumns(match_keys), RECORD_ID, list(match_keys)
    )
    person_ids_df = components_df.groupBy("component").agg(
        F.min(RECORD_ID).alias("person_id")
    )
    labelled_df = join_on(normalized_df, components_df, [RECORD_ID], "left")
    labelled_df = join_lookup(
        labelled_df.withColumn("component", F.coalesce("component", RECORD_ID)),
        person_ids_df,
        ["component"],
    )
    return labelled_df.withColumn("person_id", F.coalesce("person_id", RECORD_ID)).drop(
        "component"
    )


def merge_person_records(linked_df: DataFrame) -> DataFrame:
    """Return one row per person with a summary of its sources and the latest non-null value of each attribute."""
    return linked_df.groupBy("person_id").agg(
        F.count("*").alias("source_records"),
        F.count_distinct("source_system", "local_id").alias("accounts"),
        F.sort_array(F.collect_set("source_system")).alias("systems"),
        *[
            last_non_null(F.col(attribute), ["updated_at", RECORD_ID]).alias(attribute)
            for attribute in PERSON_ATTRIBUTES
        ],
        F.max("updated_at").alias("last_updated"),
    )


def _normalize_attributes(records_df: DataFrame, rules: PersonMatchRules) -> DataFrame:
    """Trim and lowercase names, strip non-digits from numbers, and set initials and unknown values to null."""

    def normalize_name(column: str) -> Column:
        text = F.lower(F.trim(column))
        return F.when(
            text.rlike(r"(?s)\p{L}.*\p{L}|\p{Lo}") & ~text.isin(*rules.unknown_names),
            text,
        )

    def extract_digits(column: str) -> Column:
        return F.nullif(F.regexp_replace(column, "[^0-9]", ""), F.lit(""))

    return records_df.withColumns(
        {column: normalize_name(column) for column in ("given_name", "family_name")}
        | {
            column: extract_digits(column)
            for column in ("zip_code", "phone", "insurance_number")
        }
        | {
            "birth_date": F.nullif(
                "birth_date", F.lit(rules.unknown_birth_date.isoformat()).cast("date")
            )
        }
    )


def _nullify_placeholders(normalized_df: DataFrame, max_families: int) -> DataFrame:
    result_df = normalized_df
    for column in ("phone", "insurance_number"):
        non_null_df = normalized_df.dropna(subset=[column, "family_name"])
        spelling_counts_df = non_null_df.groupBy(column).agg(
            F.count_distinct("family_name").alias("spellings")
        )
        candidates_df = join_lookup(
            non_null_df,
            spelling_counts_df.filter(F.col("spellings") > max_families),
            [column],
            "left_semi",
        )
        family_counts_df = _count_families_per_number(candidates_df, column)
        result_df = join_lookup(
            result_df,
            family_counts_df.filter(F.col("families") > max_families),
            [column],
        )
        result_df = result_df.withColumn(
            column, F.when(F.isnull("families"), F.col(column))
        ).drop("families")
    return result_df


def _count_families_per_number(records_df: DataFrame, number_column: str) -> DataFrame:
    """Count ``families`` per number: distinct family names, excluding those sharing a match key with a higher-ranked name.

    Names one typo apart are equal after deleting at most one character from each (symmetric delete),
    which avoids pairwise comparison. A fuzzy match alone does not merge equally frequent names, as
    they may belong to different families.
    """
    deletion_variants = F.expr("""
        transform(sequence(0, length(family_name)), i -> concat(left(family_name, i), substring(family_name, i + 2)))
    """)
    name_counts_df = records_df.groupBy(number_column, "family_name").count()
    fuzzy_keys_df = name_counts_df.withColumn(
        "tie", F.explode(deletion_variants.cast("array<binary>"))
    ).withColumn("order", F.lit(""))
    person_keys_df = records_df.select(
        number_column,
        "family_name",
        F.explode(F.array(*map(_match_key, _SAME_PERSON_KEYS))).alias("tie"),
    )
    person_keys_df = (
        person_keys_df.dropna()
        .distinct()
        .join(name_counts_df, [number_column, "family_name"])
        .withColumn("order", F.col("family_name"))
    )

    rank = F.struct("count", "order")
    ranked_df = fuzzy_keys_df.unionByName(person_keys_df).withColumn(
        "leads", rank == F.max(rank).over(Window.partitionBy(number_column, "tie"))
    )
    canonical_flags_df = ranked_df.groupBy(number_column, "family_name").agg(
        F.every("leads").alias("leads")
    )
    return canonical_flags_df.groupBy(number_column).agg(
        F.count_if("leads").alias("families")
    )


def _match_key(columns: Sequence[str]) -> Column:
    return F.when(
        F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns)),
        fingerprint(columns),
    )
