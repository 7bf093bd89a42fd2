"""Streaming jobs that update a target folder's tables, committing each batch exactly once."""
