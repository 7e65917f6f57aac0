"""Deterministic, seeded data splits that are independent of row order and file partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from statloom.functions.numeric import seeded_hash, seeded_uniform
from statloom.operators.ranking import add_row_numbers
from statloom.session import task_count

MAX_COPIES_PER_CHUNK = 100_000


def is_test_row(key_col: str) -> Column:
    """Flag ids divisible by 5 as test rows, giving a fixed 80/20 train/test split without a seed."""
    return col(key_col) % 5 == 0


def random_split(
    df: DataFrame, key_col: str, fraction: float, seed: int, output_col: str
) -> DataFrame:
    """Add a boolean column that is true for approximately ``fraction`` of the keys."""
    return df.withColumn(output_col, seeded_uniform(seed, key_col) < fraction)


def stratified_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int, seed: int
) -> DataFrame:
    """Add ``fold``, assigning each label's rows round-robin in random order so fold sizes differ by at most one."""
    numbered_df, _ = add_row_numbers(
        df, [label_col, seeded_hash(seed, key_col), key_col], "fold"
    )
    return numbered_df.withColumn("fold", (col("fold") % n_folds).cast("int"))


def with_content_key(
    df: DataFrame, output_col: str, copies_per_run: int = MAX_COPIES_PER_CHUNK
) -> DataFrame:
    """Add a hash-based surrogate key that also distinguishes duplicate rows.

    Identical rows are counted, then exploded with a copy index. Heavily duplicated rows are exploded
    in chunks that are distributed across tasks.
    """
    columns = df.columns
    copies = col("_copies")
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_run", explode(sequence(lit(0), copies - 1, lit(copies_per_run)))
    )
    skewed_df = chunks_df.filter(copies > copies_per_run).repartition(
        task_count(df.sparkSession), *columns, "_run"
    )
    chunk_end = least(col("_run") + copies_per_run, copies) - 1
    return (
        chunks_df.filter(copies <= copies_per_run)
        .union(skewed_df)
        .withColumn("_copy", explode(sequence("_run", chunk_end)))
        .select(*columns, xxhash64(*columns, "_copy").alias(output_col))
    )
