"""Models that are trained on historical encounters and score new ones."""
