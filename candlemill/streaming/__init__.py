"""Structured Streaming jobs. Each job resumes from its checkpoint and returns the started query."""
