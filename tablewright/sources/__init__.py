"""Readers and writers for tables, CSV exports, image folders and job outputs."""
