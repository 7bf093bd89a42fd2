"""Streaming job that maintains the quantities from each folio's latest usage report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldwright.operators.forms import get_valid_reports
from fieldwright.operators.keyed import last_per_key
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.operators.usage import get_reported_quantities
from fieldwright.scratch import materialize
from fieldwright.sources.changes import Change, append_rows, delete_rows
from fieldwright.sources.store import Store
from fieldwright.streaming.dedup import dedup_stream, get_emitted_guids_table
from fieldwright.streaming.runner import StreamJob
from fieldwright.tables import DECIMAL, FORMS, PAYLOADS, Table

# A folio's rows are replaced together, so the folio alone is the key.
CURRENT_USAGE = Table(
    "current_usage",
    key=("parent_folio",),
    columns={
        "parent_folio": "string",
        "product_name": "string",
        "qty_used": DECIMAL,
        "report_guid": "string",
        "seq": "bigint",
    },
)


def start_current_usage(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain the used quantities per folio; each new report replaces all rows of its folio."""
    listings = feed.select("guid", "seq", "polled_at")
    return dedup_stream(
        listings, job, get_emitted_guids_table(CURRENT_USAGE), _replace_folio_usage
    )


def _replace_folio_usage(listings: DataFrame, target: Store) -> list[Change]:
    payloads_df = target.read_matching(
        PAYLOADS, "guid", KeyFilter(listings.select("guid"))
    )
    reports_df = get_valid_reports(listings, payloads_df, target.read(FORMS))
    latest_df = materialize(last_per_key(reports_df, ["parent_folio"], "seq"))
    quantities_df = get_reported_quantities(latest_df, "parent_folio", "guid", "seq")
    usage_df = quantities_df.withColumnsRenamed(
        {"guid": "report_guid", "quantity": "qty_used"}
    )
    return [delete_rows(CURRENT_USAGE, latest_df), append_rows(CURRENT_USAGE, usage_df)]
