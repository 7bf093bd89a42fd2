"""Tests that compare graph-based reports with brute-force reference implementations."""

import re
from itertools import combinations

import pytest

from fieldwright.reports.documents import document_lineage, service_cases
from fieldwright.reports.names import product_spelling_groups
from fieldwright.tables import DOCUMENT_EXT, DOCUMENTS, PRODUCTS
from tests.support.brute_force import (
    find_connected_components,
    edit_distance,
    traverse_chain,
)
from tests.support.compare import assert_same_rows
from tests.support.world import InputDataset


@pytest.fixture(params=["sample", "messy"])
def folder(request, tables_at, messy_dir):
    return tables_at("sf0.001") if request.param == "sample" else messy_dir


def test_lineage(spark, folder):
    documents = {
        row["document_id"]: row for row in InputDataset.load(folder).rows[DOCUMENTS]
    }
    parent_ids = {
        document_id: row["source_document_id"] for document_id, row in documents.items()
    }
    expected = []
    for document_id in documents:
        path = traverse_chain(document_id, parent_ids)
        root = path and path[-1]
        expected.append(
            {
                "document_id": document_id,
                "status": (
                    "loop"
                    if not path
                    else "rooted" if parent_ids[root] is None else "dangling"
                ),
                "root_document_id": root,
                "root_folio": path and documents[root]["folio"],
                "depth": path and len(path) - 1,
            }
        )
    assert_same_rows(document_lineage(spark, folder), expected)


def test_service_cases(spark, folder):
    dataset = InputDataset.load(folder)
    documents = {row["document_id"]: row for row in dataset.rows[DOCUMENTS]}
    tickets = {row["document_id"]: row["ticket"] for row in dataset.rows[DOCUMENT_EXT]}

    def are_linked(a, b):
        guid = documents[a]["activity_guid"]
        ticket = tickets.get(a) or ""
        return (
            b in (a, documents[a]["source_document_id"])
            or (guid is not None and guid == documents[b]["activity_guid"])
            or (re.search("[0-9]", ticket) and ticket == tickets.get(b))
        )

    expected = [
        {
            "document_id": document_id,
            "case_id": case[0],
            "case_size": len(case),
            "case_opened": min(documents[member]["created_on"] for member in case),
        }
        for case in find_connected_components(
            (a, b) for a in documents for b in documents if are_linked(a, b)
        )
        for document_id in case
    ]
    assert_same_rows(service_cases(spark, folder), expected)


def test_spelling_groups(spark, folder):
    names = {
        row["product_id"]: re.sub(" +", " ", (row["product_name"] or "").lower()).strip(
            " "
        )
        for row in InputDataset.load(folder).rows[PRODUCTS]
    }
    edges = [
        (a, b)
        for a, b in combinations(names, 2)
        if names[a] and names[b] and edit_distance(names[a], names[b], limit=1) <= 1
    ]
    expected = [
        {"product_id": product_id, "group_id": group[0], "group_size": len(group)}
        for group in find_connected_components(edges + list(zip(names, names)))
        for product_id in group
    ]
    assert edges
    assert_same_rows(product_spelling_groups(spark, folder), expected)
