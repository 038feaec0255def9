"""Readers and writers for tables and exports."""
