"""Readers and writers for source files, tables, reports and model artifacts."""
