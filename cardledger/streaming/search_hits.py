"""Match saved searches against incoming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.search import search_cards
from cardledger.operators.validation import parse_cards_leniently
from cardledger.streaming.live_table import LiveTable


class SavedSearchHits(LiveTable):
    """One row per query and matching card, with the first and last run that listed the card."""

    inputs = ("run_ts", "card_json")
    schema = """
        query_id bigint, card_id string, first_run_ts timestamp_ntz, last_run_ts timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str, queries_df: DataFrame):
        super().__init__(spark, path)
        self._queries = queries_df

    def absorb(self, batch_df: DataFrame) -> None:
        """Search the batch's distinct (card id, name) pairs and merge the matches into the table."""
        cards_df = (
            parse_cards_leniently(batch_df)
            .groupBy("card_id", "card_name")
            .agg(
                F.min("run_ts").alias("first_run_ts"),
                F.max("run_ts").alias("last_run_ts"),
            )
        )
        self._table.publish(
            self.read()
            .unionByName(search_cards(cards_df, self._queries).drop("card_name"))
            .groupBy("query_id", "card_id")
            .agg(
                F.min("first_run_ts").alias("first_run_ts"),
                F.max("last_run_ts").alias("last_run_ts"),
            )
        )
