"""Readers for tables and text files, and writers that are safe to interrupt and rerun."""
