"""Test helpers for building small tables and comparing results."""

import contextlib
import importlib
import io
import json
import math
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardledger.plans import Query
from cardledger.schemas import TABLE_SCHEMAS

FIRST_DAY = date(2025, 3, 3)
FEED_URI = "https://files.example/default.json"
MANIFEST = json.dumps({"data": [{"type": "default_cards", "download_uri": FEED_URI}]})


def day(number: int) -> date:
    """Return the date ``number`` days after ``FIRST_DAY``. Day 0 is a Monday."""
    return FIRST_DAY + timedelta(days=number)


def make_timestamp(number: int, hour: int = 8) -> datetime:
    return datetime.combine(day(number), time(hour))


def make_log_row(card_id, number, usd, hour=8, **others) -> dict:
    return {
        "stamp": f"{make_timestamp(number, hour):%d/%m/%Y, %H:%M:%S}",
        "card_name": "Red Bolt",
        "card_id": card_id,
        "collector_number": card_id,
        "set_code": "s1",
        "rarity": "common",
        "usd": usd,
        **others,
    }


def card_json(card_id="c1", usd="1.50", without=(), **others) -> str:
    card = {
        "id": card_id,
        "name": "Red Bolt",
        "collector_number": "007",
        "set": "s1",
        "rarity": "common",
        "prices": {"usd": usd},
        **others,
    }
    return json.dumps({key: value for key, value in card.items() if key not in without})


def run_row(number: int, hour: int = 8, **others) -> dict:
    return {
        "run_ts": make_timestamp(number, hour),
        "run_kind": "scheduled",
        "manifest_status": 200,
        "manifest_body": MANIFEST,
        "feed_status": 200,
        **others,
    }


def make_feed_rows(
    number: int, payloads: Iterable[str | None], first_id: int = 0, **others
) -> list[dict]:
    return [
        {
            "record_id": number * 1000 + i,
            "run_ts": make_timestamp(number),
            "download_uri": FEED_URI,
            "landed_at": make_timestamp(number),
            "card_json": payload,
            **others,
        }
        for i, payload in enumerate(payloads, first_id)
    ]


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows, filling missing values with null.

    ``schema`` is either a DDL string or the name of an input table.
    """
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[dict | tuple]
) -> Path:
    """Append the rows to an input table as a new Parquet file and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), file_path)
    return file_path


def get_data_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final executed plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def measure_shuffle_write(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run ``job`` and return its total shuffle write as ``(rows, bytes)``."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = jvm_context.statusStore().stageList(
            None, False, False, empty_quantiles, []
        )
        return map(stages_newest_first.apply, range(stages_newest_first.size()))

    last_stage_id = next((stage.stageId() for stage in get_stages()), -1)
    job()
    n_rows = n_bytes = 0
    for stage in get_stages():
        if stage.stageId() <= last_stage_id:
            break
        n_rows += stage.shuffleWriteRecords()
        n_bytes += stage.shuffleWriteBytes()
    return n_rows, n_bytes


def get_reference_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(data_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on the input tables in ``data_dir`` and return the column names and rows."""
    with contextlib.closing(duckdb.connect()) as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Floats use a tolerance."""
    actual = sorted(map(_plain, df.collect()), key=_sort_key)
    expected = sorted(map(_plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(f"Found {actual_row} in place of {expected_row}")
    assert actual[len(expected) :] == expected[len(actual) :]


def _plain(row: Iterable) -> tuple:
    return tuple(value.asDict() if isinstance(value, Row) else value for value in row)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
