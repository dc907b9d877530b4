"""Readers for flow tables, score logs, run records and uploaded CSVs."""
