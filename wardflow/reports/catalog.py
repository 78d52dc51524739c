"""Registry of dashboard visuals by name. Each takes a DataFrame of Gold rows."""

from wardflow.reports import clinical, demographics, executive, financial, patients

VISUALS = {
    "headline": executive.headline_figures,
    "per-cohort": executive.figures_per_cohort,
    "trends": executive.trends_by_year,
    "diagnoses": executive.leading_diagnoses,
    "quality-scores": executive.score_distribution,
    "demographics": demographics.distributions,
    "heatmap": demographics.encounter_heatmap,
    "stay-by-race": demographics.stays_by_race,
    "clinical": clinical.headline_figures,
    "gravity": clinical.gravity_distribution,
    "procedures": clinical.leading_procedures,
    "outcomes-by-age": clinical.outcomes_by_age,
    "nursing-transfers": clinical.nursing_transfers,
    "facility-severity": clinical.severity_by_facility,
    "payers": financial.payer_mix,
    "facility-costs": financial.costliest_facilities,
    "area-margins": financial.margins_by_area,
    "case-group-charges": financial.charges_by_case_group,
    "patients": patients.golden_records,
    "readmissions": patients.readmission_flags,
}
