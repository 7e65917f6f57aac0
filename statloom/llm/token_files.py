"""Tokenized corpus storage: one plane-encoded file per range of documents, plus a manifest of the files."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr
from tokenizers import Tokenizer

from statloom.llm.arrays import RaggedArray, batch_by_size, iter_text_slices
from statloom.llm.execution import get_shuffle_partitions, store
from statloom.llm.files import (
    resolve_folder_uri,
    create_output_folder,
    open_input_file,
    written,
)
from statloom.llm.planes import PlaneLayout, PlaneReader, write_planes
from statloom.llm.tokenizing import TextEncoder, with_end_id

DECODE_BATCH_IDS = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the ids to a new folder in ascending ``doc_id`` order.

    Returns the manifest ``shard, file, n_documents, n_tokens, start``, which is written last and acts as
    the completion marker. A null or empty text encodes as just ``end_id``. No rows are dropped: rows with
    a duplicate ``doc_id`` are ordered by text, and rows with a null ``doc_id`` come last.
    """
    if plane_bits not in (1, 8):
        raise ValueError(f"a plane holds 1 or 8 bits of each id, not {plane_bits}")
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    id_bits = max(end_id, *tokenizer.get_vocab().values(), 1).bit_length()
    layout = PlaneLayout(chunk_ids, -(-id_bits // plane_bits), plane_bits)
    root = create_output_folder(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                yield batch["doc_id"][row_slice], with_end_id(
                    tokenizer_bc.value["encoder"].encode(texts), end_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            shard = TaskContext.get().partitionId()
            file_name = f"tokens-{shard:06d}.planes"
            with written(f"{root}/{file_name}") as sink:
                n_docs, n_tokens = write_planes(
                    sink, encode_batches(chain([first_batch], batches)), layout
                )
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "file": [file_name],
                    "n_documents": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    sort_key = asc_nulls_last("doc_id")
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key, "text")
    manifest_df = store(
        sorted_df.mapInArrow(
            write_partition, "shard long, file string, n_documents long, n_tokens long"
        )
    )
    tokenizer_bc.unpersist()
    # The unpartitioned window runs in a single task, but the manifest has only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids``, where ``start`` is the token offset in the corpus.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``packed`` is set.
    """
    root = resolve_folder_uri(spark, folder)

    def read_file(file_name: str, start_offset: int) -> Iterator[pa.RecordBatch]:
        with open_input_file(f"{root}/{file_name}") as source:
            reader = PlaneReader(source)
            for row_slice in batch_by_size(
                reader.documents["n_tokens"], DECODE_BATCH_IDS
            ):
                documents, offsets = (
                    reader.documents[row_slice],
                    reader.offsets[row_slice.start : row_slice.stop + 1],
                )
                ids = RaggedArray(
                    reader.ids(offsets[0], offsets[-1]).view(np.int32),
                    offsets - offsets[0],
                )
                ids_col = (
                    ids.to_binary()
                    if packed
                    else pa.ListArray.from_arrays(ids.offsets.astype("i4"), ids.values)
                )
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start_offset + offsets[:-1],
                        "n_tokens": ids.sizes,
                        "ids": ids_col,
                    }
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest").repartitionById(
        get_shuffle_partitions(spark), expr("int(shard)")
    )
    return manifest_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )
