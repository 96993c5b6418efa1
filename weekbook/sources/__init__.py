"""Readers for the input tables and for incoming CSV and spreadsheet files."""
