"""Readers for the input tables and the workbook directory scan."""
