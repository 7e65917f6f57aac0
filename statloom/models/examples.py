"""Labelled data, partitioned and cached for the repeated passes needed to fit and explain a model."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id

from statloom.functions.arrow import from_matrix, pack_arrays, to_matrix, unpack_arrays
from statloom.functions.numeric import seeded_hash

MAX_BLOCK_ROWS = 250_000
SUMS_PER_TASK = 128
PACKED_BLOCKS_PER_TASK = 8
LAYOUT_SEED = 1009
PARTIAL_SUMS_SCHEMA = "number long, sums array<double>"
PACKED_BLOCKS_SCHEMA = "number long, block binary"

Predictor = Callable[[np.ndarray], np.ndarray]
BlockAggregator = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
BlockTransform = Callable[..., Iterable[np.ndarray]]


class Examples:
    """Rows with a unique ``key``, a ``features`` array and a ``label``, cached when used as a context manager.

    Rows are partitioned into blocks of bounded size and sorted, both by a seeded hash of the key. Each block
    is therefore a random sample, a lost block is recomputed identically, and the same rows give the same
    model on any cluster. Use :func:`sum_over_scan` for aggregations that do not need random samples.
    """

    def __init__(self, rows: DataFrame, key: str, blocks: int | None = None) -> None:
        self.n, self.key = rows.count(), key
        self.blocks = blocks or max(
            2, math.ceil(math.sqrt(self.n) / 50), math.ceil(self.n / MAX_BLOCK_ROWS)
        )
        key_hash = seeded_hash(LAYOUT_SEED, key)
        self.rows = rows.repartition(self.blocks, key_hash).sortWithinPartitions(
            key_hash
        )

    def __enter__(self) -> "Examples":
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def total(
        self, aggregator: BlockAggregator, sums_per_task: int = SUMS_PER_TASK
    ) -> np.ndarray:
        """Sum the flat array ``aggregator(features, labels, block_id)`` over all blocks.

        Partial sums are tree-aggregated in a fixed order, so the result is bitwise reproducible.
        """
        return sum_over_blocks(self.rows, aggregator, sums_per_task, self.blocks)


def map_blocks(
    rows: DataFrame,
    func: Callable[[np.ndarray, np.ndarray, int], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func(features, labels, block_id)`` to each non-empty partition."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := [batch for batch in batches if len(batch)]:
            features = np.concatenate(
                [to_matrix(batch["features"]) for batch in buffered]
            )
            labels = np.concatenate(
                [batch["label"].to_numpy(zero_copy_only=False) for batch in buffered]
            )
            buffered.clear()
            yield from func(
                features, labels.astype(float), TaskContext.get().partitionId()
            )

    return rows.select("features", "label").mapInArrow(map_partition, schema)


def sum_over_blocks(
    rows: DataFrame,
    aggregator: BlockAggregator,
    sums_per_task: int = SUMS_PER_TASK,
    blocks: int | None = None,
) -> np.ndarray:
    """Sum the output of ``aggregator`` as in :meth:`Examples.total`, treating each partition as a block."""
    partials = map_blocks(
        rows,
        lambda *block: [_to_partial_sum_batch(block[-1], aggregator(*block))],
        PARTIAL_SUMS_SCHEMA,
    )
    return _tree_sum(partials, blocks or rows.rdd.getNumPartitions(), sums_per_task)


class PackedBlocks:
    """Blocks serialized to one binary value each for hundreds of passes, cached when used as a context manager.

    Task startup can cost more than aggregating a block, so cached blocks are coalesced to several per task.
    """

    def __init__(self, packed_df: DataFrame, blocks: int) -> None:
        self._cells = packed_df
        self._blocks = blocks
        self._is_filled = False

    @classmethod
    def of(
        cls, rows: DataFrame, blocks: int, arrange: BlockTransform
    ) -> "PackedBlocks":
        """Pack the arrays returned by ``arrange(features, labels)`` for each partition."""

        def pack_block(
            features: np.ndarray, labels: np.ndarray, block_id: int
        ) -> Iterator[pa.RecordBatch]:
            yield _to_packed_block_batch(block_id, arrange(features, labels))

        # A lost block may be recomputed by a coalesced task, so use the block's own partition id, not the task's.
        return cls(
            map_blocks(rows, pack_block, PACKED_BLOCKS_SCHEMA).withColumn(
                "number", spark_partition_id()
            ),
            blocks,
        )

    def __enter__(self) -> "PackedBlocks":
        self._cells.persist()
        return self

    def __exit__(self, *_) -> None:
        self._cells.unpersist()

    def total(self, aggregator: Callable[..., np.ndarray]) -> np.ndarray:
        """Sum ``aggregator(*arrays)`` over all blocks, as in :func:`sum_over_blocks`."""
        n_cores = self._cells.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(self._blocks / (n_cores * PACKED_BLOCKS_PER_TASK))
        packed_df = (
            self._cells.coalesce(n_tasks)
            if self._is_filled and n_tasks < self._blocks
            else self._cells
        )
        partials = _map_packed_blocks(
            packed_df,
            lambda block_id, arrays: _to_partial_sum_batch(
                block_id, aggregator(*arrays)
            ),
            PARTIAL_SUMS_SCHEMA,
        )
        self._is_filled = self._cells.is_cached
        return _tree_sum(partials, self._blocks, SUMS_PER_TASK)

    def rearranged(self, arrange: BlockTransform) -> "PackedBlocks":
        """Return new packed blocks by applying ``arrange`` to each block's arrays."""
        packed_df = _map_packed_blocks(
            self._cells,
            lambda block_id, arrays: _to_packed_block_batch(block_id, arrange(*arrays)),
            PACKED_BLOCKS_SCHEMA,
        )
        return PackedBlocks(packed_df, self._blocks)


@contextmanager
def packed_totals(
    rows: DataFrame, blocks: int, arrange: BlockTransform
) -> Iterator[Callable[..., np.ndarray]]:
    """Pack and cache blocks that need no further transforms, and yield their :meth:`PackedBlocks.total` method."""
    with PackedBlocks.of(rows, blocks, arrange) as packed:
        yield packed.total


def sum_over_scan(
    rows: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flat integer array ``count_fn(features)`` over all rows, without shuffling or caching the input."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(count_fn(to_matrix(batch["features"])) for batch in batches)
        )
        yield pa.record_batch({"place": np.arange(len(counts)), "n": counts})

    partials = rows.select("features").mapInArrow(count_partition, "place long, n long")
    return (
        partials.groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("place")["n"]
        .to_numpy()
    )


def predicted(
    predict: Predictor, features: Column | str = "features", result_type: str = "double"
) -> Column:
    """Return a prediction column by applying ``predict`` to ``features`` in Arrow batches."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        predictions = predict(to_matrix(vectors))
        return (
            from_matrix(predictions) if predictions.ndim == 2 else pa.array(predictions)
        )

    return arrow_udf(predict_batch, result_type)(features)


def with_vectors(rows: DataFrame) -> DataFrame:
    """Convert the ``features`` column from arrays to Spark ML vectors."""
    return rows.withColumn("features", array_to_vector(col("features")))


def _map_packed_blocks(
    packed_df: DataFrame,
    func: Callable[[int, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed_block in zip(
                batch["number"].to_pylist(), batch["block"]
            ):
                yield func(block_id, unpack_arrays(packed_block))

    return packed_df.mapInArrow(map_partition, schema)


def _tree_sum(partials: DataFrame, n_partials: int, sums_per_task: int) -> np.ndarray:
    def merge_partials(key: tuple, children: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_partial_sum_batch(key[0].as_py(), _sum_partials(children))]
        )

    while n_partials > sums_per_task:
        keyed_df = partials.withColumn("parent", expr(f"number div {sums_per_task}"))
        partials = keyed_df.groupBy("parent").applyInArrow(
            merge_partials, PARTIAL_SUMS_SCHEMA
        )
        n_partials = math.ceil(n_partials / sums_per_task)
    return _sum_partials(partials.toArrow())


def _to_packed_block_batch(
    block_id: int, arrays: Iterable[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch({"number": [block_id], "block": [pack_arrays(*arrays)]})


def _to_partial_sum_batch(block_id: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": [block_id],
            "sums": from_matrix(np.asarray(sums, float).reshape(1, -1)),
        }
    )


def _sum_partials(partials: pa.Table) -> np.ndarray:
    return to_matrix(partials.sort_by("number")["sums"]).sum(axis=0)
