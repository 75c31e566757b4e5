"""Helpers for handling data skew, where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.workspace import materialize

# A task can sort this many narrow rows in a few hundred megabytes.
TASK_ROWS = 1 << 21
_KEY_SLOTS = 4096


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to ``lookup``, with an optional ``where`` condition.

    Spark broadcasts the lookup if it is under the session's broadcast threshold. Otherwise both
    sides are shuffled and adaptive query execution splits skewed partitions, but only if neither
    shuffle is shared with another operator: next to an aggregation on the same keys, the hot key
    stays in one task. Adding a hash of the keys to the join condition forces dedicated shuffles.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    conditions = [F.xxhash64(*keys) == F.xxhash64(*lookup_keys)]
    conditions += [
        F.col(key) == F.col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    if where is not None:
        conditions.append(where)
    renamed_lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(renamed_lookup, conditions, how).drop(*lookup_keys)


def mitigate_skew(
    df: DataFrame, keys: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[int]]:
    """Pre-aggregate hot ``keys`` and return the result with leading arguments for ``repartition``.

    One pass counts the rows per hash bucket of the keys. Only buckets containing a hot key go
    through ``pre_aggregate``, which must preserve the columns. The returned list holds a partition
    count if the session's shuffle partition setting would cause a spill, and is empty otherwise.
    """
    bucket = F.pmod(F.xxhash64(*keys), _KEY_SLOTS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if hot_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_rows / _KEY_SLOTS + TASK_ROWS / 4
    ]:
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(
            pre_aggregate(df.filter(bucket.isin(hot_buckets)))
        )
    n_partitions = n_rows // TASK_ROWS + 1
    needs_more_partitions = n_partitions > int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df, [n_partitions] if needs_more_partitions else []


def is_clustered(df: DataFrame, key: str, partition_id: Column | None = None) -> bool:
    """Check whether rows with the same key are mostly co-located, like runs in an append-only log.

    If so, writing one file per partition and key produces few files even without a shuffle.
    ``df`` may be a summary, with ``partition_id`` giving each key's original partition.
    """
    partition_id = F.spark_partition_id() if partition_id is None else partition_id
    partition_key_pairs = df.select(partition_id.alias("task"), key).distinct()
    ideal_file_count = F.approx_count_distinct("task") + F.approx_count_distinct(key)
    return partition_key_pairs.agg(F.count("*") <= 2 * ideal_file_count).first()[0]


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``before`` and ``total``: the exclusive prefix sum and total of ``weight`` per group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned evenly
    regardless of group, and each partition is summed separately and offset by the preceding ones.
    Range boundaries come from sampling, so the rows are materialized before being read twice.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *range_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("before", F.sum(weight).over(cumulative_window) - weight)
        .join(offsets, range_keys)
        .withColumn("before", F.col("before") + F.col("_offset"))
        .drop("_range", "_offset")
    )
