"""Network analysis of the user-to-account reaction graph."""
