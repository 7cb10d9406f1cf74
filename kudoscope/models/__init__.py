"""Models that are trained on the stores and score users, notes and accounts."""
