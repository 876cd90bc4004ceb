"""Idempotent batch jobs that connect operators to sources and sinks."""
