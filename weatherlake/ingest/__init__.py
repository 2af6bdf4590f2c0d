"""Ingestion from the city list to validated rows: request manifests, response parsing, validation and routing."""
