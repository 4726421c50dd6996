"""Whole jobs: each reads input tables, runs operators and publishes its outputs."""
