"""Queries for the summary tables and the executive, demographics, clinical and financial dashboards."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.queries.extract import Extract, new_lakehouse
from wardflow.reports import (
    clinical,
    demographics,
    estimates,
    executive,
    filters,
    financial,
)


def gold_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a Gold run: row count, distinct patients and facilities, coverage and key averages."""
    extract = Extract(spark, folder)
    return executive.summarize_run(extract.encounters(), extract.facilities())


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KPIs: encounters, lifetime financials, length of stay, per-encounter averages and home discharge rate."""
    return executive.headline_figures(Extract(spark, folder).encounters())


def lifetime_kpis_cohort_once(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime metrics by age group, counting each cohort once, and how much the KPI cards overstate them."""
    return executive.figures_per_cohort(Extract(spark, folder).encounters())


def yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute encounter volume, distinct patients, charges versus costs and hospital transfers by discharge year."""
    return executive.trends_by_year(Extract(spark, folder).encounters())


def top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten diagnoses by encounter count, overall and for each year and age group selection."""
    return executive.leading_diagnoses(Extract(spark, folder).encounters())


def filtered_dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs for each saved dashboard filter selection."""
    extract = Extract(spark, folder)
    return filters.compute_kpis_per_selection(
        extract.encounters(), extract.table("report_filters")
    )


def demographic_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute encounter counts, shares and distinct patients by age group, gender, race, ethnicity and zip code."""
    return demographics.distributions(Extract(spark, folder).encounters())


def age_gender_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average lifetime encounters by age group and gender."""
    return demographics.encounter_heatmap(Extract(spark, folder).encounters())


def stay_by_race(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average length of stay by race, from both cohort averages and encounter-level values."""
    return demographics.stays_by_race(Extract(spark, folder).encounters())


def clinical_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute emergency encounters, emergency department visits and the ever-expired rate, overall and per year."""
    return clinical.headline_figures(Extract(spark, folder).encounters())


def severity_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of encounters by severity of illness and by risk of mortality."""
    return clinical.gravity_distribution(Extract(spark, folder).encounters())


def top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten procedures by encounter count."""
    return clinical.leading_procedures(Extract(spark, folder).encounters())


def age_group_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the home discharge rate and average cost per encounter by age group."""
    return clinical.outcomes_by_age(Extract(spark, folder).encounters())


def nursing_transfers_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten diagnoses by total transfers to skilled nursing facilities."""
    return clinical.nursing_transfers(Extract(spark, folder).encounters())


def facility_average_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average severity code by most recent facility name."""
    return clinical.severity_by_facility(Extract(spark, folder).encounters())


def payer_charges_and_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute charges by primary payer, and the payer mix by each cohort's first payer."""
    return financial.payer_mix(Extract(spark, folder).encounters())


def top_cost_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five facilities by total lifetime costs."""
    return financial.costliest_facilities(Extract(spark, folder).encounters())


def charge_cost_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return all charge-versus-cost scatter plot points for patients aged 50+ with major or extreme severity."""
    encounters_df = Extract(spark, folder).encounters()
    return financial.get_scatter_points(
        encounters_df, severities=["Major", "Extreme"], age_groups=["50-69", "70+"]
    )


def margin_by_service_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross margin by service area, from both cohort margins and encounter-level amounts."""
    return financial.margins_by_area(Extract(spark, folder).encounters())


def charge_by_drg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average charge per encounter by diagnosis-related group (DRG)."""
    return financial.charges_by_case_group(Extract(spark, folder).encounters())


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient, diagnosis and encounter counts per service area and overall."""
    return estimates.estimate_distinct_counts(Extract(spark, folder).cleansed())


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of charges, costs and length of stay by severity and primary payer."""
    return estimates.estimate_percentiles(Extract(spark, folder).silver())
