"""Infer catalog entries for forms that are missing from the form catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from fieldwright.functions.json_text import value_text
from fieldwright.functions.payloads import product_lines
from fieldwright.operators.forms import (
    REQUISITION_SLOTS,
    explode_answers,
    parse_first_payloads,
)
from fieldwright.operators.keyed import lookup, union_by_name
from fieldwright.scratch import materialize
from fieldwright.settings import USAGE
from fieldwright.sources.store import Store
from fieldwright.tables import CONTACTS, DOCUMENTS, FORMS, PAYLOADS, PRODUCTS

# Minimum share of a slot's lines that must match catalog products for it to be the items slot.
MIN_CATALOG_SHARE = 0.25

_FEATURES = ("contact_share", "folio_share")
_SUBJECT_SLOT = REQUISITION_SLOTS["technician"]


def infer_form_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer `kind`, `items_slot` and `has_pay_type` for each form missing from the catalog.

    The items slot is the slot with the most lines matching catalog products. The kind is that of
    the nearest centroid of catalogued forms, based on how often the fourth answer is a technician
    or a folio. Forms without product lines, such as checklists, get null predictions. The match
    shares are returned as supporting evidence.

    Usage reports never store a pay type. For requisitions, `has_pay_type` cannot be inferred from
    the forms or the ERP items, so it is left null for the user to set.
    """
    store = Store(spark, data_dir)
    forms = store.read(FORMS)
    profiles = materialize(_profile_forms(store))
    labeled_profiles = profiles.join(forms.select("form_guid", "kind"), "form_guid")
    centroids = (
        labeled_profiles.groupBy("kind")
        .agg(*(avg(f).alias(f) for f in _FEATURES))
        .collect()
    )
    predicted_kind = when(
        col("items_slot").isNotNull(), _predict_nearest_kind(centroids)
    )
    return profiles.join(forms, "form_guid", "left_anti").select(
        "form_guid",
        "activities",
        predicted_kind.alias("kind"),
        "items_slot",
        when(predicted_kind == USAGE, False).alias("has_pay_type"),
        "catalog_share",
        *_FEATURES,
    )


def _predict_nearest_kind(centroids: list[Row]) -> Column:
    """Return the kind whose centroid is nearest to the row's features. There are at most two."""
    if not centroids:
        return lit(None).cast("string")
    distances = [
        struct(
            sum((col(f) - centroid[f]) ** 2 for f in _FEATURES),
            lit(centroid.kind).alias("kind"),
        )
        for centroid in centroids
    ]
    return array_min(array(*distances))["kind"]


def _profile_forms(store: Store) -> DataFrame:
    """Return each form's likely items slot and its fourth answer's contact and folio shares."""
    activities = parse_first_payloads(store.read(PAYLOADS)).filter(
        "form_guid IS NOT NULL"
    )
    is_subject_slot = col("slot") == _SUBJECT_SLOT
    answer_texts = when(is_subject_slot, array(value_text("value"))).otherwise(
        product_lines("value")["product_name"]
    )
    text_counts = (
        explode_answers(activities, "form_guid")
        .select("form_guid", "slot", explode(answer_texts).alias("text"))
        .groupBy("form_guid", "slot", "text")
        .count()
    )
    flag_cols = ["is_contact", "is_folio", "is_product"]
    reference_dfs = [
        store.read(CONTACTS).selectExpr("contact_name AS text", "1 AS is_contact"),
        store.read(DOCUMENTS).selectExpr("folio AS text", "1 AS is_folio"),
        store.read(PRODUCTS).selectExpr("product_name AS text", "1 AS is_product"),
    ]
    text_flags = (
        union_by_name(reference_dfs)
        .groupBy("text")
        .agg(*(F.max(c).alias(c) for c in flag_cols))
    )
    slot_stats = (
        lookup(text_counts, text_flags, ["text"])
        .fillna(0, flag_cols)
        .groupBy("form_guid", "slot")
        .agg(
            F.sum("count").alias("mentions"),
            *(
                (F.sum(col(c) * col("count")) / F.sum("count")).alias(c)
                for c in flag_cols
            ),
        )
    )
    is_candidate_slot = ~is_subject_slot & (col("is_product") >= MIN_CATALOG_SHARE)
    slot_score = when(
        is_candidate_slot, struct(col("is_product") * col("mentions"), "slot")
    )

    def get_subject_metric(column: str) -> Column:
        return zeroifnull(F.max(when(is_subject_slot, col(column))))

    return slot_stats.groupBy("form_guid").agg(
        get_subject_metric("mentions").alias("activities"),
        max_by("slot", slot_score).alias("items_slot"),
        max_by("is_product", slot_score).alias("catalog_share"),
        get_subject_metric("is_contact").alias("contact_share"),
        get_subject_metric("is_folio").alias("folio_share"),
    )
