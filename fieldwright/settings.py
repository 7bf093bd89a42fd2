"""Deployment configuration: forms, input and target locations, poll timing and ERP codes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldwright.functions.text import collated_name, exact_name
from fieldwright.tables import (
    DOCUMENT_FISCAL,
    DOCUMENTS,
    FORMS,
    ITEMS,
    PRODUCTS,
    REQUISITION_TYPE,
)

REQUISITION = "requisition"
USAGE = "usage"

POLL_PERIOD = timedelta(seconds=30)
LOOKBACK = timedelta(minutes=10)

# Normalizers for matching names and folios. Many databases ignore case and trailing spaces.
NAME_NORMALIZERS = {"exact": exact_name, "collated": collated_name}

ErpCodes = Mapping[str, Mapping[str, object]]

# Constant column values that the ERP expects on every row the sync inserts, keyed by table.
ERP_CODES: ErpCodes = {
    DOCUMENTS.name: {
        "module_id": 1214,
        "document_type_id": REQUISITION_TYPE,
        "doc_recipient_id": 1,
        "owned_business_entity_id": 1,
        "business_entity_id": 2,
        "depot_id": 1,
        "language_id": 3,
        "currency_id": 3,
        "rate": 1,
        "sub_total": 0,
        "total": 0,
        "total_tax": 0,
        "created_by": 1,
    },
    DOCUMENT_FISCAL.name: {"financial_operation_id": 0, "annex_version": "3.3"},
    ITEMS.name: {
        "must_be_delivered": 1,
        "product_id": 0,
        "discount_perc": 0,
        "tax_type_id": 5,
        "tax_perc": 0.16,
        "unit_price": 0,
        "total": 0,
    },
    PRODUCTS.name: {
        "available_for_sale": 1,
        "new_product": 1,
        "can_sale_negative": 1,
        "product_type_id": 1,
    },
}


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid."""


@dataclass(frozen=True)
class Form:
    """Configuration for one form: its kind and the answer slot that holds its product lines."""

    form_guid: str
    kind: str
    items_slot: int
    has_pay_type: bool = False

    def __post_init__(self) -> None:
        if self.kind not in (REQUISITION, USAGE):
            raise SettingsError(
                f"form {self.form_guid!r} has the unknown kind {self.kind!r}"
            )
        if not isinstance(self.items_slot, int) or self.items_slot < 0:
            raise SettingsError(
                f"form {self.form_guid!r} needs an items_slot of 0 or more"
            )


@dataclass(frozen=True)
class SyncSettings:
    """Sync configuration, as defined in a settings file."""

    input: str
    target: str
    forms: tuple[Form, ...]
    codes: ErpCodes = field(default_factory=lambda: ERP_CODES)
    matching: str = "exact"

    def __post_init__(self) -> None:
        if self.matching not in NAME_NORMALIZERS:
            raise SettingsError(
                f"matching must be one of {', '.join(NAME_NORMALIZERS)}"
            )
        _require_unique_forms(self.forms)

    @classmethod
    def from_json(cls, text: str) -> SyncSettings:
        """Parse JSON with `input`, `target`, `forms`, and optional `matching` and `codes` overrides."""
        try:
            config = json.loads(text)
            forms = tuple(Form(**form) for form in config.pop("forms"))
            codes = _override_codes(config.pop("codes", {}))
            return cls(forms=forms, codes=codes, **config)
        except (json.JSONDecodeError, KeyError, TypeError) as error:
            raise SettingsError(f"unreadable settings: {error}") from error


def form_catalog(spark: SparkSession, forms: Sequence[Form]) -> DataFrame:
    """Build the form catalog DataFrame from the configured forms."""
    _require_unique_forms(forms)
    if not forms:
        return FORMS.empty(spark)
    return FORMS.conform(
        spark.createDataFrame(pa.Table.from_pylist([asdict(f) for f in forms]))
    )


def _require_unique_forms(forms: Sequence[Form]) -> None:
    counts = Counter(form.form_guid for form in forms)
    duplicate_guids = sorted(guid for guid, count in counts.items() if count > 1)
    if duplicate_guids:
        raise SettingsError(
            f"forms listed more than once: {', '.join(duplicate_guids)}"
        )


def _override_codes(overrides: ErpCodes) -> ErpCodes:
    unknown_codes = [
        f"{table}.{column}"
        for table, values in overrides.items()
        for column in values
        if column not in ERP_CODES.get(table, {})
    ]
    if unknown_codes:
        raise SettingsError(f"unknown ERP codes: {', '.join(unknown_codes)}")
    return {
        table: {**values, **overrides.get(table, {})}
        for table, values in ERP_CODES.items()
    }
