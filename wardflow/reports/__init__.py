"""Dashboards, summary tables, marts and the star schema."""
