"""Readers for the input tables and for folders of raw files."""
