"""What a stream wrote batch by batch, read as a table in which a key's latest batch replaces its earlier ones.

Every ``merge_every``-th batch also writes the table as it then stands. Readers
start from the latest such state and add the batches after it, so reading costs no more as
a stream grows older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.session import list_children


def latest_rows(spark: SparkSession, path: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Per key, the rows of the latest batch (below ``before``, if given) that wrote any, with their ``batch_id``."""
    dated = f"{schema}, batch_id bigint"
    rows = spark.read.schema(dated).parquet(f"{path}/batches")
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    # A state named n holds the batches below n.
    states = [int(name.removeprefix("before=")) for name in list_children(spark, f"{path}/states")]
    for state in sorted(states, reverse=True):
        folder = f"{path}/states/before={state}"
        if (before is None or state < before) and "_SUCCESS" in list_children(spark, folder):
            rows = rows.filter(F.col("batch_id") >= state).unionByName(spark.read.schema(dated).parquet(folder))
            break
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*keys, "batch_id"], "left_semi")


def write_batch(rows: DataFrame, batch_id: int, path: str, schema: str, keys: list[str], merge_every: int = 50) -> None:
    """Store one batch. A batch repeated after a failure replaces itself and the state written with it."""
    if batch_id and batch_id % merge_every == 0:
        state = latest_rows(rows.sparkSession, path, schema, keys, before=batch_id)
        state.write.mode("overwrite").parquet(f"{path}/states/before={batch_id}")
    rows.write.mode("overwrite").parquet(f"{path}/batches/batch_id={batch_id}")
