"""DataFrame operators: cleaning, dimensions, issues, KPIs, reports, validation, support."""
