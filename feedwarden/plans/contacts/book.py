"""Persistent contact table, updated by merging edits."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.plans.contacts.sheet import (
    CONTACT_KEY,
    validate_sheet,
    normalize_contacts,
)
from feedwarden.schemas import CONTACT_EDITS_SCHEMA
from feedwarden.sources.tables import Tables
from feedwarden.storage import files
from feedwarden.storage.snapshots import SnapshotTable


class ContactStore:
    """Stores each contact with its latest edit, if any.

    Removals are kept as tombstones, so a late-arriving older addition cannot restore a contact.
    Applying edits is therefore idempotent and independent of arrival order and batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, CONTACT_EDITS_SCHEMA)

    @classmethod
    def under(cls, spark: SparkSession, output: str) -> Self:
        """Return the store read by a silence check with the same `output` directory."""
        return cls(spark, f"{output}/contact_book")

    def exists(self) -> bool:
        """Return whether a snapshot has been written."""
        return self._table.current() is not None

    def add_sheet(self, sheet: DataFrame) -> None:
        """Merge a contact sheet into the store. Any edit to the same contact takes precedence."""
        self._table.replace(self._merged(sheet.select(*CONTACT_KEY)))

    def apply_edits(self, edits: DataFrame) -> None:
        """Merge a batch of additions and removals; other kinds of edit are ignored."""
        self._table.replace(
            self._merged(edits.where(F.col("edit_kind").isin("add", "remove")))
        )

    def read(self, sheet: DataFrame | None = None) -> DataFrame:
        """Return the active contacts and the time each was last added by an edit.

        If given, `sheet` is merged into the result without being persisted.
        """
        contacts = (
            self._table.read()
            if sheet is None
            else self._merged(sheet.select(*CONTACT_KEY))
        )
        active_contacts = contacts.where(~F.col("edit_kind").eqNullSafe("remove"))
        return active_contacts.select(*CONTACT_KEY, "edited_at")

    def _merged(self, updates: DataFrame) -> DataFrame:
        valid_updates = normalize_contacts(updates).dropna(subset=list(CONTACT_KEY))
        last_edit = F.max(F.struct("edited_at", "edit_id", "edit_kind")).alias(
            "last_edit"
        )
        return (
            self._table.read()
            .unionByName(valid_updates, allowMissingColumns=True)
            .groupBy(*CONTACT_KEY)
            .agg(last_edit)
            .select(*CONTACT_KEY, "last_edit.*")
        )


def current_contacts(tables: Tables, output: str) -> DataFrame:
    """Return recipients from the last sheet loaded under `output`, falling back to the input table.

    If `output` has a contact store, its edits are applied and only valid contacts are returned.
    """
    spark = tables.spark
    store = ContactStore.under(tables.spark, output)
    has_loaded_sheet = files.exists(spark, f"{output}/contacts.parquet")
    sheet = (Tables(spark, output) if has_loaded_sheet else tables).contacts()
    if not store.exists():
        return sheet
    validated = validate_sheet(
        store.read(sheet), tables.stations(), tables.escalation_levels()
    )
    return validated.where(F.col("outcome") == "ok").select(*CONTACT_KEY)
