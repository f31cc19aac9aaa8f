"""Declared schemas and readers of the keyed event tables."""
