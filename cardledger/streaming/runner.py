"""Run a streaming query until all available data has been processed.

Spark replays a micro-batch if the query stopped before committing it. Every batch handler in this
package is idempotent, which gives exactly-once results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each new micro-batch and stops when caught up."""
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
