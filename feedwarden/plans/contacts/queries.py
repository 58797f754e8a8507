"""Predefined contact jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.batches import split_into_batches
from feedwarden.plans.contacts.book import ContactStore
from feedwarden.plans.contacts.coverage import count_recipients_per_level
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.sources.tables import Tables
from feedwarden.storage.workspace import new_scratch_path


def contacts_apply_edits(
    spark: SparkSession, data_dir: str, num_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Store the contact sheet under `output`, merge the edits in batches, and return the result."""
    tables = Tables(spark, data_dir)
    contact_store = ContactStore.under(
        spark, output or new_scratch_path(spark, "contacts")
    )
    contact_store.add_sheet(tables.contacts())
    for batch in split_into_batches(tables.contact_edits(), "edit_id", num_batches):
        contact_store.apply_edits(batch)
    return contact_store.read()


def contact_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether silence alerts have a deliverable recipient, per station and escalation level."""
    tables = Tables(spark, data_dir)
    policy = Ladder.from_table(tables.escalation_levels())
    return count_recipients_per_level(tables.stations(), tables.contacts(), policy)
