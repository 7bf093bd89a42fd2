"""Operators that prepare a text corpus for training language models.

Operators that evaluate documents individually return their input with one additional column, named
by the `output` argument. An existing column of that name is replaced; all others pass through
unchanged, regardless of name. Null text is treated as empty, and empty input produces empty output.
"""
