"""Batch jobs that read inputs or stored tables, run operators and models, and write the results."""
