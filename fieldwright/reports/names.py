"""Name matching reports: collation differences, spelling variants and fuzzy catalog matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, coalesce, col, count, posexplode

from fieldwright.functions.payloads import get_slot_text
from fieldwright.functions.text import clean_name, collated_name, folded_name
from fieldwright.operators.forms import REQUISITION_SLOTS
from fieldwright.operators.graphs import connected_components
from fieldwright.operators.keyed import lookup
from fieldwright.operators.spelling import find_nearest_names, find_single_edit_links
from fieldwright.reports.forms import explode_form_lines
from fieldwright.scratch import materialize
from fieldwright.settings import REQUISITION
from fieldwright.sources.activities import get_routed_activities
from fieldwright.sources.store import Store
from fieldwright.tables import CONTACTS, PRODUCTS


def loose_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technician and product lookups that change if case and trailing spaces are ignored."""
    store = Store(spark, data_dir)
    technician = get_slot_text("answers", REQUISITION_SLOTS["technician"])
    names = array_prepend(coalesce("lines.product_name", array()), technician)
    name_counts = (
        get_routed_activities(store)
        .filter(col("kind") == REQUISITION)
        .select(posexplode(names))
        .selectExpr("if(pos = 0, 'contact', 'product') AS lookup", "col AS name")
        .groupBy("lookup", "name")
        .agg(count("*").alias("mentions"))
        .withColumn("collated", collated_name("name"))
    )
    contacts = store.read(CONTACTS).selectExpr(
        "'contact'", "contact_name", "contact_id"
    )
    products = store.read(PRODUCTS).selectExpr(
        "'product'", "product_name", "product_id"
    )
    erp_names = contacts.union(products).toDF("lookup", "name", "id")
    exact_ids = erp_names.groupBy("lookup", "name").agg(F.min("id").alias("exact_id"))
    collated_ids = erp_names.groupBy(
        "lookup", collated_name("name").alias("collated")
    ).agg(F.min("id").alias("loose_id"))
    with_exact_id = name_counts.join(exact_ids, ["lookup", "name"], "left")
    return (
        lookup(with_exact_id, collated_ids, ["lookup", "collated"], "inner")
        .filter("NOT (loose_id <=> exact_id)")
        .drop("collated")
    )


def product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants created by registering free-text names as products.

    Two names are linked if their edit distance is at most one after normalizing case and
    whitespace. Each group is a connected component of the resulting graph.
    """
    products = Store(spark, data_dir).read(PRODUCTS)
    products = products.select("product_id", clean_name("product_name").alias("name"))
    names = materialize(
        products.dropna().groupBy("name").agg(F.min("product_id").alias("node"))
    )
    components = connected_components(
        find_single_edit_links(names.select("node", "name"))
    )
    members = lookup(
        products, names.join(components, "node", "left"), ["name"]
    ).selectExpr("product_id", "coalesce(component, node, product_id) AS component")
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"]).drop("component")


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest catalog product within edit distance two for each unmatched name."""
    products = Store(spark, data_dir).read(PRODUCTS)
    unmatched_names = materialize(
        explode_form_lines(spark, data_dir)
        .filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(count("*").alias("mentions"))
        .join(products.select("product_name").distinct(), "product_name", "left_anti")
        .withColumn("name", folded_name("product_name"))
    )
    catalog = products.select("product_id", folded_name("product_name")).toDF(
        "id", "name"
    )
    return lookup(
        unmatched_names, find_nearest_names(unmatched_names, catalog), ["name"]
    ).selectExpr(
        "product_name AS typed_name", "mentions", "id AS product_id", "distance"
    )
