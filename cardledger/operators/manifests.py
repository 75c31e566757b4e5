"""Parse manifests: the service's list of bulk datasets, fetched at the start of every run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.json_text import decode_data_list, preserve_number_format
from cardledger.schemas import MANIFEST_ENTRY_JSON_SCHEMA

# The manifest type of the dataset with one record per printing.
DEFAULT_DATASET = "default_cards"


def parse_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Explode each readable manifest into one row per entry, with its list index ``pos``."""
    entries = manifests.select("run_ts", F.posexplode(_entries()).alias("pos", "entry"))
    return entries.select("run_ts", "pos", "entry.*")


def find_unreadable_manifests(manifests: DataFrame) -> DataFrame:
    """Return the runs whose manifest is not a JSON object with a ``data`` list."""
    return manifests.filter(_entries().isNull()).select("run_ts")


def resolve_dataset(
    manifests: DataFrame, dataset_type: str = DEFAULT_DATASET
) -> DataFrame:
    """Add ``found`` and the ``download_uri`` of the first exact match for ``dataset_type``."""
    matches = F.filter(_entries(), lambda entry: entry["type"] == dataset_type)
    first_match = F.col("first_match")
    return (
        manifests.withColumn("first_match", evaluate_once(F.get(matches, 0)))
        .withColumns(
            {
                "found": first_match.isNotNull(),
                "download_uri": first_match["download_uri"],
            }
        )
        .drop("first_match")
    )


def _entries() -> Column:
    body = preserve_number_format(F.col("manifest_body"), ["type", "download_uri"])
    return decode_data_list(body, MANIFEST_ENTRY_JSON_SCHEMA)
