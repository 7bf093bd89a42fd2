"""Views over the form service's tables, used as inputs to reports and repair jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldwright.operators.feed import drop_loaded_activities, first_listings
from fieldwright.operators.forms import (
    parse_first_payloads,
    validate_listings,
    route_forms,
    get_valid_reports,
)
from fieldwright.operators.usage import lookup_parent
from fieldwright.scratch import materialize
from fieldwright.settings import REQUISITION
from fieldwright.sources.store import Store
from fieldwright.tables import DOCUMENTS, FEED, FORMS, LOCATIONS, PAYLOADS


def get_routed_activities(store: Store) -> DataFrame:
    """Return each fetched activity with its form catalog entry and lines, without validation."""
    return route_forms(parse_first_payloads(store.read(PAYLOADS)), store.read(FORMS))


def get_validated_activities(store: Store, listings: DataFrame) -> DataFrame:
    """Return the listed activities with their parsed content, validation `status` and `reason`."""
    return validate_listings(listings, *map(store.read, (PAYLOADS, FORMS, LOCATIONS)))


def get_valid_requisitions(store: Store, listings: DataFrame) -> DataFrame:
    return get_validated_activities(store, listings).filter(
        f"status = 'valid' AND kind = '{REQUISITION}'"
    )


def get_matched_reports(store: Store) -> DataFrame:
    """Return valid usage reports whose GUID is not on any document, each with its parent, if any."""
    documents = store.read(DOCUMENTS)
    listings = drop_loaded_activities(
        first_listings(store.read(FEED), "polled_at"), documents
    )
    reports = get_valid_reports(listings, store.read(PAYLOADS), store.read(FORMS))
    return lookup_parent(materialize(reports), documents)
