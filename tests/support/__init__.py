"""Shared test data builders, pure-Python reference implementations and assertion helpers."""
