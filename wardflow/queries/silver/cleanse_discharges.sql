SELECT record_id, total_charges, total_costs, length_of_stay, gender, year AS discharge_year,
    certificate AS operating_certificate_number, grams AS birth_weight, diagnosis_code AS ccs_diagnosis_code,
    procedure_code AS ccs_procedure_code, drg_code AS apr_drg_code, mdc_code AS apr_mdc_code,
    severity_code AS apr_severity_of_illness_code
FROM cleansed
