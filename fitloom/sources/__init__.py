"""Readers and writers for tables with explicit schemas, CSV, record feeds, image batch files, weights and results."""
