"""Transformations and refresh jobs for the Bronze, Silver and Gold layers."""
