"""The lake's jobs: silver cleaning, gold aggregation, reports and the refresh pipeline."""
