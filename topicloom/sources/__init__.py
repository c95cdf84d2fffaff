"""Readers and writers for tables, XML directories, models and text reports."""
