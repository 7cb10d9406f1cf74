"""Read-only analyses of the stores, the polls and the results of requests."""
