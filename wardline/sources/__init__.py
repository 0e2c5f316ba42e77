"""Readers for the input tables and incoming files."""
