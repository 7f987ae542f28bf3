"""Batch jobs that run plans, validate the results and publish tables to a warehouse."""
