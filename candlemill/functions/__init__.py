"""Reusable column expressions that are independent of any table."""
