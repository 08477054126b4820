"""Batch jobs that change the warehouse: loads, corrections, backfills and exports."""
