"""Words of whole texts as numpy arrays, for tasks that hash or count them.

A word is a run of characters other than the six ASCII white-space ones
(space and 0x09 to 0x0D).  Distinct words are hashed once per slice and looked
up by code, so the cost per word stays at a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once inside a task; bounds the temporary arrays, not the texts.
SLICE_BYTES = 8 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, stop) of consecutive rows whose texts hold about `limit` bytes; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = total = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the offsets of each text's words; a null text has none."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(trimmed)
    counts = np.diff(split.offsets.to_numpy())
    counts[pc.equal(trimmed, "").to_numpy(zero_copy_only=False)] = 0
    flat = split.flatten()
    flat = flat.filter(pc.not_equal(flat, ""))
    return flat, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word as an index into the distinct words, the distinct words, and the offsets of each text."""
    flat, offsets = words_of(texts)
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, offsets


def hashed(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))
