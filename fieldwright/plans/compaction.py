"""Compact tables that have accumulated files over many runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fieldwright.plans.increments import RUN_LOG
from fieldwright.plans.staging import STAGING, STAGING_QUARANTINE
from fieldwright.plans.sync import BOOKKEEPING_TABLES
from fieldwright.sources.store import Store
from fieldwright.tables import CONTACTS, DOCUMENT_TABLES, LANDED_TABLES, PRODUCTS

_SYNCED_TABLES = (*DOCUMENT_TABLES, PRODUCTS)
_INPUT_TABLES = (*LANDED_TABLES, CONTACTS)
_INTERNAL_TABLES = (*BOOKKEEPING_TABLES, RUN_LOG, STAGING, STAGING_QUARANTINE)


def compact_target(
    spark: SparkSession,
    target_dir: str,
    input_dir: str | None = None,
    with_inputs: bool = False,
) -> Store:
    """Compact a target's document, product, ledger, staging and landed tables.

    Each table is rewritten to files that hold only its current rows, sorted for lookups. Readers
    and later runs see the same rows and ids as before, even if compaction is interrupted.

    `with_inputs` also copies the service's tables and the contacts from the input folder, so a
    batch can look up its rows without a full scan. Files later added to an input table are read
    alongside the copy; after any other change the table is read in full until the next compaction.
    """
    target = Store(spark, target_dir, base=input_dir)
    tables_to_copy = (
        (*_SYNCED_TABLES, *_INPUT_TABLES) if with_inputs else _SYNCED_TABLES
    )
    # Querying the highest ids records them in the commit, which saves the next run a scan.
    target.highest_id("document_id", *DOCUMENT_TABLES)
    target.highest_id("product_id", PRODUCTS)
    target.rewrite(
        [
            table
            for table in (*_SYNCED_TABLES, *_INPUT_TABLES, *_INTERNAL_TABLES)
            if target.has_written(table)
            or (table in tables_to_copy and target.holds(table))
        ]
    )
    return target
