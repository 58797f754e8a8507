"""Pipeline from the manually edited contact sheet to the silence check's outbox."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import instant
from feedwarden.plans.contacts.book import ContactStore
from feedwarden.plans.contacts.sheet import load_sheet
from feedwarden.plans.silence.job import SilenceCheck
from feedwarden.schemas import STATION
from feedwarden.sources.tables import Tables
from feedwarden.storage.workspace import temporary_stages


def notify_from_sheet(
    csv_path: str, tables: Tables, output: str, run_times: Iterable[datetime]
) -> DataFrame:
    """Load the sheet, run the silence check at each run time, and return all outbox messages.

    Edits made up to each run time, including late-arriving ones, are merged before that run. They
    affect that run's recipients but never modify or resend earlier messages.
    """
    check = SilenceCheck(tables, output)
    contact_store = ContactStore.under(tables.spark, output)
    with temporary_stages():
        load_sheet(csv_path, tables.stations(), tables.escalation_levels(), output)
        for as_of in run_times:
            contact_store.apply_edits(
                tables.contact_edits().where(F.col("edited_at") <= instant(as_of))
            )
            check.run(as_of)
    messages = check.outbox().withColumnRenamed("notified_at", "as_of")
    return messages.select("as_of", STATION, "last_data_ts", "gap_level", "recipients")
