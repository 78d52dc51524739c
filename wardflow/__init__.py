"""Incremental processing of hospital discharges on Spark, using a medallion architecture.

CSV files are ingested into Bronze as raw text, cleansed and deduplicated to one row per encounter in Silver,
and enriched with cohort history in Gold. Dashboards, marts and models read from these layers.
"""
