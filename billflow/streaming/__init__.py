"""Continuously maintained aggregates over arriving invoice and project entry files."""
