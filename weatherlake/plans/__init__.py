"""Batch jobs that load the history tables, maintain derived tables and publish reports."""
