"""Composed jobs: warehouse builds, analyses, dashboards, checks and publishing."""
