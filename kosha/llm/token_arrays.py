"""Words of Arrow text columns as flat arrays, so that tasks handle whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are held at once; a longer text is a part of its own.
PART_BYTES = 8 << 20


def parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column of about ``size`` bytes each."""
    number = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    edges = np.flatnonzero(np.diff(number)) + 1
    for start, end in zip([0, *edges], [*edges, len(texts)]):
        if end > start:
            yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, which ASCII white space separates, and the n + 1 places where the texts' words begin and end.

    A NULL text has no words.
    """
    cut = pc.ascii_split_whitespace(texts.fill_null(""))
    found, bounds = cut.values, cut.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(found), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return found.filter(filled), before[bounds]
