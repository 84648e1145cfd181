"""Column builders shared by the jobs: text, numbers, flags and KPI aggregates."""
