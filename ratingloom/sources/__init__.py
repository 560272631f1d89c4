"""Readers and writers for input tables, raw files, reports and crash-safe output directories."""
