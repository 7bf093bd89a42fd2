"""Integrity and lineage reports for ERP documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    nullifzero,
    when,
    zeroifnull,
)

from fieldwright.operators.graphs import connected_components, find_chain_roots
from fieldwright.operators.keyed import lookup, union_by_name
from fieldwright.sources.store import Store
from fieldwright.tables import (
    DOCUMENT_EXT,
    DOCUMENT_FISCAL,
    DOCUMENTS,
    ITEMS,
    REQUISITION_TYPE,
)

_INTEGRITY_CHECKS = {
    "no_ext": "is_requisition AND has_ext IS NULL",
    "no_fiscal": "is_requisition AND has_fiscal IS NULL",
    "no_items": "is_requisition AND item_rows IS NULL",
    "line_gap": "is_requisition AND (first_line != 1 OR last_line != item_rows)",
    "dangling_source": "source_document_id IS NOT NULL AND source_exists IS NULL",
    "no_header": "is_requisition IS NULL",
}


def incomplete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially written requisitions, dangling source references and rows with no header."""
    store = Store(spark, data_dir)
    headers = _with_source_exists_flag(store.read(DOCUMENTS)).withColumn(
        "is_requisition", col("document_type_id") == REQUISITION_TYPE
    )
    child_tables = [
        store.read(DOCUMENT_EXT).selectExpr("document_id", "true AS has_ext"),
        store.read(DOCUMENT_FISCAL).selectExpr("document_id", "true AS has_fiscal"),
        store.read(ITEMS).select("document_id", "line_number"),
    ]
    child_stats = (
        union_by_name(child_tables)
        .groupBy("document_id")
        .agg(
            F.max("has_ext").alias("has_ext"),
            F.max("has_fiscal").alias("has_fiscal"),
            nullifzero(count("line_number")).alias("item_rows"),
            F.min("line_number").alias("first_line"),
            F.max("line_number").alias("last_line"),
        )
    )
    problems = array(
        *(
            when(expr(condition), problem)
            for problem, condition in _INTEGRITY_CHECKS.items()
        )
    )
    return headers.join(child_stats, "document_id", "full").select(
        "document_id",
        explode(array_compact(problems)).alias("problem"),
        "folio",
        zeroifnull("item_rows").alias("item_rows"),
    )


def ambiguous_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folios shared by multiple documents, where a usage report may update the wrong one."""
    chosen_id = F.min("document_id")
    is_requisition = col("document_type_id") == REQUISITION_TYPE
    first_requisition_id = F.min(when(is_requisition, col("document_id")))
    return (
        Store(spark, data_dir)
        .read(DOCUMENTS)
        .filter("folio IS NOT NULL")
        .groupBy("folio")
        .agg(
            count("*").alias("documents"),
            count_distinct("document_type_id").alias("document_types"),
            chosen_id.alias("chosen_document_id"),
            min_by("document_type_id", "document_id").alias("chosen_type_id"),
            first_requisition_id.alias("first_requisition_id"),
            coalesce(first_requisition_id != chosen_id, lit(False)).alias(
                "misdirected"
            ),
        )
        .filter("documents > 1")
    )


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each document to its root by following source document references.

    `status` is `rooted` if the chain reaches a document with no source, `dangling` if it ends at
    a reference to a missing document, or `loop` if it enters a cycle and has no root.
    """
    documents = Store(spark, data_dir).read(DOCUMENTS)
    edges = _with_source_exists_flag(documents).selectExpr(
        "document_id", "if(source_exists, source_document_id, NULL)"
    )
    roots = documents.selectExpr(
        "document_id AS root",
        "folio AS root_folio",
        "if(source_document_id IS NULL, 'rooted', 'dangling') AS status",
    )
    lineage = lookup(find_chain_roots(edges), roots, ["root"]).withColumnRenamed(
        "node", "document_id"
    )
    return documents.join(lineage, "document_id", "left").selectExpr(
        "document_id",
        "coalesce(status, 'loop') AS status",
        "root AS root_document_id",
        "root_folio",
        "int(depth) AS depth",
    )


def service_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into cases connected by source references, shared forms or shared tickets.

    Tickets that contain no digit are placeholders and are ignored.
    """
    store = Store(spark, data_dir)
    documents = store.read(DOCUMENTS)
    tickets = store.read(DOCUMENT_EXT).filter(col("ticket").rlike("[0-9]"))
    edges = (
        _with_source_exists_flag(documents)
        .filter("source_exists")
        .select("source_document_id", "document_id")
        .union(_link_by_shared_value(documents, "activity_guid"))
        .union(
            _link_by_shared_value(
                tickets.join(documents, "document_id", "left_semi"), "ticket"
            )
        )
    )
    members = documents.join(
        connected_components(edges).withColumnRenamed("node", "document_id"),
        "document_id",
        "left",
    ).selectExpr(
        "document_id", "created_on", "coalesce(component, document_id) AS component"
    )
    cases = members.groupBy("component").agg(
        F.min("document_id").alias("case_id"),
        count("*").alias("case_size"),
        F.min("created_on").alias("case_opened"),
    )
    return lookup(members, cases, ["component"]).drop("created_on", "component")


def _with_source_exists_flag(documents: DataFrame) -> DataFrame:
    existing_ids = documents.selectExpr(
        "document_id AS source_document_id", "true AS source_exists"
    )
    return lookup(documents, existing_ids, ["source_document_id"])


def _link_by_shared_value(df: DataFrame, column: str) -> DataFrame:
    """Connect documents that share a `column` value, with an edge from their lowest ID to each."""
    min_ids = (
        df.groupBy(column)
        .agg(F.min("document_id").alias("lowest_id"), count("*").alias("sharing"))
        .filter("sharing > 1")
    )
    return lookup(df, min_ids, [column], "inner").select("lowest_id", "document_id")
