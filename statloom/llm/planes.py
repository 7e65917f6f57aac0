"""File format for token ids that transposes each chunk into bit or byte planes.

Frequent tokens have small ids, so the high planes are mostly zero and each plane has its own value
distribution, which zstandard exploits by compressing them separately. All numbers are little-endian::

    chunks          one zstandard frame per plane for each chunk of ids, lowest plane first
    chunk index     uint64 end offset of each frame
    documents       int64 id, id validity flag and uint32 token count of each document
    trailer         see TRAILER_FORMAT
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from statloom.llm.arrays import RaggedArray, prefix_sums

MAGIC_BYTES = b"IDPLANE1"
# Document count, token count, the PlaneLayout fields, and MAGIC_BYTES.
TRAILER_FORMAT = "<QQIBB8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
COMPRESSION_LEVEL = 1


class PlaneLayout(NamedTuple):
    """Chunk layout: ``chunk_ids`` ids per chunk, stored as ``planes`` planes of ``plane_bits`` (1 or 8) bits."""

    chunk_ids: int
    planes: int
    plane_bits: int

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a chunk of token ids into planes."""
        planes = [
            (ids >> plane * self.plane_bits).astype(np.uint8)
            for plane in range(self.planes)
        ]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: Iterable[bytes], count: int) -> np.ndarray:
        """Reconstruct a chunk of ``count`` token ids from its planes."""
        ids = np.zeros(count, np.uint32)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype(np.uint32) << plane_index * self.plane_bits
        return ids


def write_planes(
    sink: BinaryIO, batches: Iterable[tuple[pa.Array, RaggedArray]], layout: PlaneLayout
) -> tuple[int, int]:
    """Write batches of document ids and their token ids, and return the document and token counts."""
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, write_checksum=True)
    frame_sizes = []
    entries = []
    pending_ids = np.empty(0, np.uint32)
    n_tokens = 0

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_ids):
            planes = layout.split(ids[start : start + layout.chunk_ids])
            frame_sizes.extend(
                sink.write(compressor.compress(plane)) for plane in planes
            )

    for doc_ids, tokens in batches:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), has_id, tokens.sizes],
                dtype=DOCUMENT_DTYPE,
            )
        )
        ids, n_tokens = np.concatenate([pending_ids, tokens.values]), n_tokens + len(
            tokens.values
        )
        full_chunks, pending_ids = np.split(
            ids, [len(ids) - len(ids) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
    write_chunks(pending_ids)
    for section in (np.cumsum(frame_sizes, dtype="<u8"), *entries):
        sink.write(section.tobytes())
    n_docs = sum(map(len, entries))
    sink.write(struct.pack(TRAILER_FORMAT, n_docs, n_tokens, *layout, MAGIC_BYTES))
    return n_docs, n_tokens


class PlaneReader:
    """Random-access reader exposing a file's ``documents``, their token ``offsets``, and any range of token ids."""

    def __init__(self, source: BinaryIO):
        trailer_offset = source.seek(-struct.calcsize(TRAILER_FORMAT), 2)
        n_docs, self.n_tokens, *layout_fields, magic = struct.unpack(
            TRAILER_FORMAT, source.read()
        )
        if magic != MAGIC_BYTES:
            raise ValueError("not a whole file of token planes")
        self.source = source
        self.layout = PlaneLayout(*layout_fields)
        n_frames = -(-self.n_tokens // self.layout.chunk_ids) * self.layout.planes
        source.seek(trailer_offset - n_docs * DOCUMENT_DTYPE.itemsize - 8 * n_frames)
        self.frame_bounds = [
            0,
            *np.frombuffer(source.read(8 * n_frames), "<u8").tolist(),
        ]
        self.documents = np.frombuffer(
            source.read(n_docs * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
        )
        self.offsets = prefix_sums(self.documents["n_tokens"])
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the chunks that contain them."""
        size = self.layout.chunk_ids
        chunks = [
            self._chunk(index)
            for index in range(start // size, -(-min(stop, self.n_tokens) // size))
        ]
        return np.concatenate([np.empty(0, np.uint32), *chunks])[start % size :][
            : stop - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        size, n_planes, _ = self.layout
        bounds = self.frame_bounds[index * n_planes : (index + 1) * n_planes + 1]
        self.source.seek(bounds[0])
        planes = (
            self.decompressor.decompress(self.source.read(length))
            for length in np.diff(bounds)
        )
        return self.layout.join(planes, min(size, self.n_tokens - index * size))
