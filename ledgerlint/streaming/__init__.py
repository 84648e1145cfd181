"""Structured Streaming jobs that keep the fact and its KPIs current as lines land."""
