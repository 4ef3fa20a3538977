"""Batch ETL jobs: extract, audit, load, merge and publish."""
