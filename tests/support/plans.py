"""Helpers for inspecting which columns a physical plan shuffles."""

import re
from contextlib import redirect_stdout
from io import StringIO

from fieldwright.scratch import materialize


def get_shuffled_columns(df):
    """Return the shuffled column names, repeated once per shuffle outside of an aggregation."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return re.findall(r"(\w+)#", " ".join(exchange_inputs))


def capture_shuffles(monkeypatch, module):
    """Patch `materialize` in `module` and return a list that records each call's shuffled columns."""
    columns = []

    def materialize_spy(df, **options):
        columns.extend(get_shuffled_columns(df))
        return materialize(df, **options)

    monkeypatch.setattr(f"{module}.materialize", materialize_spy)
    return columns
