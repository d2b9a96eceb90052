"""Governed KPI definitions, aggregation at any grain, drift detection and reconciliation."""
