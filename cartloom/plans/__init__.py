"""Batch jobs that maintain the stored tables: loads, ingestion, merges, refreshes and exports."""
