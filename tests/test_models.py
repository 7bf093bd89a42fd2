"""Test that the models beat simple baselines on held-out rows and are free of data leakage."""

import copy
import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from fieldwright.duckdb_sql import build_sql
from fieldwright.models.emergencies import classify_emergencies
from fieldwright.models.layouts import infer_form_layouts
from fieldwright.models.prices import estimate_missing_prices
from fieldwright.models.quantities import (
    TRAINING_END,
    forecast_product_demand,
    predict_used_share,
)
from fieldwright.models.segments import segment_cost_centers
from fieldwright.tables import DOCUMENT_EXT, DOCUMENTS, FORMS, ITEMS, PRODUCTS
from tests.support.compare import collect_records, run_sql, values
from tests.support.world import InputDataset

REQUISITION_ITEMS_SQL = f"({build_sql('requisition_items')})"


def copy_with_changes_since(dataset, cutoff, table, folder, **overrides):
    """Save a dataset copy, overriding `table` rows of documents created at or after `cutoff`."""
    document_ids = {
        row["document_id"]
        for row in dataset.rows[DOCUMENTS]
        if row["created_on"] >= cutoff
    }
    modified = copy.copy(dataset)
    rows = [
        row | overrides if row["document_id"] in document_ids else row
        for row in dataset.rows[table]
    ]
    modified.rows = dataset.rows | {table: rows}
    return modified.save(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_used_share_beats_training_mean_baseline(spark, tables_at, scale):
    (training_stats,) = run_sql(
        tables_at(scale),
        f"""SELECT avg(least(1, greatest(0, qty_used / qty_requested))) AS mean
            FROM {REQUISITION_ITEMS_SQL}
            WHERE qty_requested > 0 AND qty_used IS NOT NULL AND created_on < '{TRAINING_END}'""",
    )
    predictions = pd.DataFrame(
        collect_records(predict_used_share(spark, tables_at(scale)))
    )
    assert predictions.predicted_share.between(0, 1).all()
    mse = ((predictions.used_share - predictions.predicted_share) ** 2).mean()
    assert mse <= 0.85 * ((predictions.used_share - training_stats["mean"]) ** 2).mean()


def test_used_share_ignores_usage_after_training_cutoff(
    spark, messy, messy_dir, tmp_path
):
    modified_dir = copy_with_changes_since(
        messy, TRAINING_END, ITEMS, tmp_path, qty_used=Decimal(9), quantity=None
    )
    columns = ("document_id", "line_number", "predicted_share")
    predictions = values(predict_used_share(spark, messy_dir), *columns)
    assert predictions and all(0 <= row[-1] <= 1 for row in predictions)
    assert values(predict_used_share(spark, modified_dir), *columns) == predictions


def test_forecast_beats_last_week_and_zero_baselines(spark, tables_at):
    history = run_sql(
        tables_at("sf0.1"),
        f"""SELECT description,
                sum(if(created_on >= '2019-07-29', qty_requested, 0))::DOUBLE AS last_week
            FROM {REQUISITION_ITEMS_SQL}
            WHERE qty_requested > 0 AND created_on >= '2019-03-04' AND created_on < '2019-08-05'
            GROUP BY description HAVING count(DISTINCT date_trunc('week', created_on)) >= 16""",
    )
    forecasts = pd.DataFrame(
        collect_records(forecast_product_demand(spark, tables_at("sf0.1")))
    )
    assert (forecasts.groupby("description").size() == 4).all() and (
        forecasts.forecast >= 0
    ).all()
    frequent = forecasts.merge(pd.DataFrame(history)).astype({"actual": float})
    baseline_error = min(
        (frequent.actual - frequent.last_week).abs().sum(), frequent.actual.sum()
    )
    assert (frequent.actual - frequent.forecast).abs().sum() <= 0.9 * baseline_error


def test_forecast_equals_median_weekly_training_demand(spark, tmp_path):
    dataset = InputDataset()
    for week, quantity in enumerate([4, 0, 900, 6, 7]):
        created_on = datetime(2019, 3, 4) + pd.Timedelta(weeks=week, days=6, hours=23)
        items = [("Tubo", quantity), ("Tubo", -1), ("Nuevo", int(week == 4))]
        dataset.add_document(week, items=items, created_on=created_on)
    input_dir = dataset.save(tmp_path)
    forecast_df = forecast_product_demand(
        spark, input_dir, training_weeks=4, forecast_weeks=2
    )
    assert values(forecast_df, "description", "actual", "forecast") == [
        ("Tubo", 0, 5),
        ("Tubo", 7, 5),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_estimates_beat_median_baseline(spark, tables_at, scale):
    prices = pd.DataFrame(
        collect_records(estimate_missing_prices(spark, tables_at(scale)))
    ).astype(float)
    log_prices = np.log(prices[prices.price_list > 0])
    mae = (log_prices.estimated_price - log_prices.price_list).abs().mean()
    assert (
        mae
        <= 0.6 * (log_prices.price_list.median() - log_prices.price_list).abs().mean()
    )


def test_price_estimate_has_no_target_leakage(spark, tmp_path):
    dataset = InputDataset().add_product(None).add_product("Tubo X-1", Decimal("2.5"))
    dataset.add_product("Tubo X-2", Decimal(0)).add_product("Tubo X-1")
    estimates = []
    for i, price in enumerate([None, Decimal(7), Decimal(10**9)]):
        dataset.rows[PRODUCTS][-1]["price_list"] = price
        prices_df = estimate_missing_prices(spark, dataset.save(tmp_path / str(i)))
        estimates.append(dict(values(prices_df, "product_id", "estimated_price")))
    assert len({estimate[4] for estimate in estimates}) == 1
    assert all(
        0 < value < math.inf for estimate in estimates for value in estimate.values()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_emergency_classifier_meets_roc_auc_threshold(spark, tables_at, scale):
    predictions = pd.DataFrame(
        collect_records(classify_emergencies(spark, tables_at(scale)))
    ).dropna()
    positives = predictions.label.sum()
    positive_rank_sum = predictions.score.rank()[predictions.label == 1].sum()
    roc_auc = (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(predictions) - positives)
    )
    assert roc_auc >= 0.75


def test_emergency_scores_depend_only_on_comments(spark, messy, messy_dir, tmp_path):
    scores = dict(
        values(classify_emergencies(spark, messy_dir), "document_id", "score")
    )
    documents = messy.rows[DOCUMENTS]
    comments = {
        row["document_id"]: (row["comments"] or "").lower() for row in documents
    }
    assert (
        len({(comments[document_id], score) for document_id, score in scores.items()})
        == 3
    )
    modified_dir = copy_with_changes_since(
        messy, TRAINING_END, DOCUMENT_EXT, tmp_path, is_emergency=1
    )
    new_scores = dict(
        values(classify_emergencies(spark, modified_dir), "document_id", "score")
    )
    assert new_scores == pytest.approx(scores)


def test_emergency_scores_equal_base_rate_without_training_comments(spark, tmp_path):
    dataset = InputDataset().add_document(9, comments="Humo")
    for document_id, label in enumerate([1, 0, 0, 0]):
        dataset.add_document(document_id, created_on=datetime(2019, 7, 1))
        dataset.add(DOCUMENT_EXT, document_id=document_id, is_emergency=label)
    scores = values(classify_emergencies(spark, dataset.save(tmp_path)), "score")
    assert scores == pytest.approx([0.25])


def test_emergency_scores_are_zero_without_training_data(spark, tmp_path):
    input_dir = InputDataset().add_document(1, comments="Humo").save(tmp_path)
    assert values(classify_emergencies(spark, input_dir), "label", "score") == [
        (None, 0)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, tables_at, scale
):
    items = pd.DataFrame(
        run_sql(
            tables_at(scale),
            f"""SELECT cost_center, product_type_id
                FROM {REQUISITION_ITEMS_SQL}
                JOIN erp_products p ON p.product_id = catalog_product_id""",
        )
    )
    counts = pd.crosstab(items.cost_center, items.product_type_id)
    line_counts = counts.sum(axis=1)
    profiles = counts.div(line_counts, axis=0)[line_counts >= 10]
    segments = pd.DataFrame(
        collect_records(segment_cost_centers(spark, tables_at(scale)))
    )
    segments = segments.set_index("cost_center").sort_index()
    assert segments.lines.to_dict() == line_counts[line_counts >= 10].to_dict()
    assert segments.segment.between(0, 5).all()

    centroids = profiles.groupby(segments.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[segments.segment].values, axis=1
    )
    assert segments.distance.values == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.35 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("product_types", [[1], [1, 1, 2, 3]])
def test_segmentation_handles_fewer_profiles_than_segments(
    spark, tmp_path, product_types
):
    dataset = InputDataset()
    for i, product_type in enumerate(product_types):
        dataset.add(PRODUCTS, product_id=i, product_type_id=product_type)
        dataset.add_document(i).add(DOCUMENT_EXT, document_id=i, cost_center=f"CC-{i}")
        for line_number in range(10):
            dataset.add(
                ITEMS, document_id=i, line_number=line_number, catalog_product_id=i
            )
    segments_df = segment_cost_centers(spark, dataset.save(tmp_path))
    assert len(set(values(segments_df, "segment"))) == len(set(product_types))
    assert values(segments_df, "distance") == [0] * len(product_types)


def test_high_cardinality_product_types_have_no_feature_collisions(spark, tmp_path):
    dataset = InputDataset()
    for product_type in range(6144):
        dataset.add(PRODUCTS, product_id=product_type, product_type_id=product_type)
    for cost_center in range(384):
        dataset.add_document(cost_center).add(
            DOCUMENT_EXT, document_id=cost_center, cost_center=str(cost_center)
        )
        product_ids = [cost_center % 6 * 1024] * 16 + [
            *range(16 * cost_center, 16 * cost_center + 16)
        ]
        for line_number, product_id in enumerate(product_ids):
            dataset.add(
                ITEMS,
                document_id=cost_center,
                line_number=line_number,
                catalog_product_id=product_id,
            )
    rows = collect_records(segment_cost_centers(spark, dataset.save(tmp_path)))
    assert len({(int(row["cost_center"]) % 6, row["segment"]) for row in rows}) == 6
    assert len({row["segment"] for row in rows}) == 6
    between_cluster_sum_of_squares = 384 * 0.5**2 * 5 / 6
    assert (
        sum(row["distance"] ** 2 for row in rows)
        <= 0.35 * between_cluster_sum_of_squares
    )


def test_infers_layouts_of_forms_missing_from_catalog(spark, tables_at, tmp_path):
    dataset = InputDataset.load(tables_at("sf0.01"))
    held_out = ("frm-req-02", "frm-req-03", "frm-use-02")
    dataset.rows[FORMS] = [
        row for row in dataset.rows[FORMS] if row["form_guid"] not in held_out
    ]
    assert values(
        infer_form_layouts(spark, dataset.save(tmp_path)), *FORMS.columns
    ) == [
        *((f"frm-chk-0{n}", None, None, None) for n in (1, 2, 3)),
        ("frm-req-02", "requisition", 12, None),
        ("frm-req-03", "requisition", 17, None),
        ("frm-req-10", "requisition", 17, None),
        ("frm-use-02", "usage", 6, False),
    ]
