"""Parsing and validation of raw, possibly malformed CSV price log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.csv_text import split_csv_record
from cardledger.functions.prices import cast_price, is_finite
from cardledger.operators.series import with_time_columns
from cardledger.schemas import CARD_COLUMNS, SNAPSHOT_COLUMNS

OK = "ok"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into the price log columns, ``snapshot_ts`` and a ``verdict``.

    The verdict is the first matching status of ``header``, ``malformed`` (not seven valid fields),
    ``bad_stamp``, ``bad_price`` (empty or not finite) and ``ok``.
    """
    field_names = ["stamp", *CARD_COLUMNS, "usd"]
    fields = F.col("fields")
    status = (
        F.when(F.col("line_text") == ",".join(SNAPSHOT_COLUMNS), "header")
        .when(fields.isNull(), "malformed")
        .when(F.col("snapshot_ts").isNull(), "bad_stamp")
        .when(is_finite(F.col("usd")), OK)
        .otherwise("bad_price")
    )
    parsed = (
        lines.withColumn(
            "fields",
            evaluate_once(split_csv_record(F.col("line_text"), len(field_names))),
        )
        .withColumns({name: fields[index] for index, name in enumerate(field_names)})
        .withColumn("usd", cast_price(F.col("usd")))
    )
    return with_time_columns(parsed).withColumn("verdict", status).drop("fields", "day")
