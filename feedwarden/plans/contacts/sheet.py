"""Load and validate the contact sheet from its CSV export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.text import normalize_code, normalize_email
from feedwarden.operators.joins import join_lookup
from feedwarden.schemas import CONTACTS_SCHEMA, STATION
from feedwarden.sources.csv_files import read_csv, write_csv
from feedwarden.storage.workspace import materialize

CONTACT_KEY = (STATION, "gap_level", "email")

# Exactly one @ with text on both sides. Whitespace and separators suggest a list or free text.
_SINGLE_EMAIL_PATTERN = r"\A[^@\s,;]+@[^@\s,;]+\z"


def is_single_email(email: Column) -> Column:
    """Return whether a normalized value is a single well-formed email address."""
    return email.rlike(_SINGLE_EMAIL_PATTERN)


def normalize_contacts(contacts: DataFrame) -> DataFrame:
    """Trim spaces and normalize case in station IDs and email addresses."""
    return contacts.withColumns(
        {
            STATION: normalize_code(F.col(STATION)),
            "email": normalize_email(F.col("email")),
        }
    )


def validate_sheet(
    sheet: DataFrame, stations: DataFrame, levels: DataFrame
) -> DataFrame:
    """Return each distinct normalized contact with its `num_rows` in the sheet and its `outcome`.

    The outcome is `ok`, or the first validation failure that prevents the contact from being alerted.
    """
    contacts = (
        normalize_contacts(sheet)
        .groupBy(*CONTACT_KEY)
        .agg(F.count("*").alias("num_rows"))
    )
    for master_data, join_key in ((stations, STATION), (levels, "gap_level")):
        known_keys = master_data.select(
            join_key, F.lit(True).alias(f"known_{join_key}")
        )
        contacts = join_lookup(
            contacts, known_keys, [join_key], "left", spread_by="email"
        )
    outcome = (
        F.when(F.col("known_substation_id").isNull(), "unknown_station")
        .when(F.col("known_gap_level").isNull(), "unknown_level")
        .when(is_single_email(F.col("email")), "ok")
        .otherwise("bad_email")
    )
    return contacts.select(*CONTACT_KEY, outcome.alias("outcome"), "num_rows")


def load_sheet(
    csv_path: str, stations: DataFrame, levels: DataFrame, output: str
) -> DataFrame:
    """Load and validate the sheet at `csv_path`, and return the validation results.

    Valid rows overwrite `<output>/contacts.parquet`, which subsequent silence checks with the same
    `output` read. Rejected rows are written to `<output>/rejected_contacts` as CSV for the sheet's
    maintainer to review.
    """
    sheet = read_csv(stations.sparkSession, csv_path, CONTACTS_SCHEMA)
    validation_results = materialize(validate_sheet(sheet, stations, levels))
    is_valid = F.col("outcome") == "ok"
    valid_contacts = validation_results.where(is_valid).select(*CONTACT_KEY)
    valid_contacts.write.mode("overwrite").parquet(f"{output}/contacts.parquet")
    write_csv(
        validation_results.where(~is_valid),
        f"{output}/rejected_contacts",
        mode="overwrite",
    )
    return validation_results
