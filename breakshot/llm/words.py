"""Words of whole batches of texts, as positions in a list of distinct words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split ``texts`` at ASCII white space.

    Returns the number of words of each text (0 for null), the words of all
    texts in order as indices, and the distinct words that these refer to.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    full = pc.not_equal(flat, "")
    owners = np.repeat(np.arange(len(texts)), sizes)[full.to_numpy(zero_copy_only=False)]
    coded = flat.filter(full).dictionary_encode()
    return np.bincount(owners, minlength=len(texts)), coded.indices.to_numpy(), coded.dictionary


def gather(lengths: np.ndarray, values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Concatenate variable-length rows of ``values`` (of ``lengths`` each, one after another) in ``order``."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[order]
    ends = np.cumsum(taken)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[order] - (ends - taken), taken)]
