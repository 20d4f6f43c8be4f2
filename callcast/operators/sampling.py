"""Stratified random sampling with a fixed sample size per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from callcast.operators.joins import join_lookup

# Distinguishes duplicate rows in a file-based table, independently of partitioning.
FILE_POSITION = ("_metadata.file_name", "_metadata.row_index")


def sample_per_series(
    df: DataFrame,
    keys: Sequence[str],
    size: int = 200,
    seed: int = 0,
    id_cols: Sequence[str] = FILE_POSITION,
) -> DataFrame:
    """Sample up to ``size`` rows per series without replacement and add each row's sampling ``weight``.

    Rows are ranked by a seeded hash of their values and ``id_cols``. The lowest hashes are kept, so the sample
    is deterministic. Rows with high hashes are filtered out before the shuffle; the probability that this leaves
    too few rows is below 1e-25.
    """
    hashed = df.withColumn(
        "ticket", xxhash64(lit(seed), *df.columns, *id_cols) / 2.0**64 + 0.5
    )
    with_counts = join_lookup(
        hashed, df.groupBy(*keys).agg(expr("count(*) AS series_rows")), keys
    )
    candidates = with_counts.filter(f"ticket * series_rows <= {3 * size + 64}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("ticket"))
    sampled = candidates.withColumn("place", row_number).filter(f"place <= {size}")
    return sampled.select(
        *df.columns, expr(f"series_rows / least(series_rows, {size}) AS weight")
    )
