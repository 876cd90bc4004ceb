"""Readers and writers for tables, files, saved models, vendors and external databases."""
