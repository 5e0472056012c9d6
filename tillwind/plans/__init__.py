"""Batch jobs, with one package per data source."""
