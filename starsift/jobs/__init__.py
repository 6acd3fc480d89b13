"""Batch jobs that read inputs and write reports, tables or models to the given directories."""
