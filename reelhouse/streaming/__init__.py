"""Structured Streaming versions of the extract, the per-film counts and the merge."""
