"""Tokenization of texts by splitting them into fragments and deduplicating those.

Tokens never span certain boundaries, such as the one before a word. Split at these, a few megabytes of text
contain several times fewer distinct fragments than total fragments, and each distinct one is encoded only once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.errors import SourceError
from tieout.llm.tasks import to_flat_buffer, from_flat_buffer

ID_TYPE = "<u4"

# Size limit for the cache of fragments and token ids that a worker keeps between batches.
REMEMBERED_BYTES = 20 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SourceError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


class FragmentEncoder:
    """Encodes texts using ``encode_new``, which maps uncached fragments to their token ids, both as byte strings.

    The first fragments seen, which tend to be the most frequent, are cached for all later batches.
    """

    def __init__(self, encode_new: Callable[[pa.Array], pa.Array]):
        self._encode_new = encode_new
        self._fragments = self._ids = pa.array([], pa.large_binary())

    def encode(
        self,
        code_units: np.ndarray,
        offsets: np.ndarray,
        can_split: np.ndarray,
        end_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts that ``offsets`` delimit in ``code_units``, returning flat token ids and per-text offsets.

        ``can_split`` indicates, for each pair of adjacent code units, whether a fragment may end between them.
        """
        is_boundary = np.zeros(len(code_units) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_flat_buffer(code_units, boundaries).dictionary_encode()
        ids, id_offsets = to_flat_buffer(
            self._encode_distinct(fragments.dictionary).take(fragments.indices), ID_TYPE
        )
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _encode_distinct(self, fragments: pa.Array) -> pa.Array:
        matches = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(uncached))
        ids = (
            pa.concat_arrays([self._ids, self._encode_new(uncached)])
            if len(uncached)
            else self._ids
        )
        if self._fragments.nbytes + uncached.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, uncached]),
                ids,
            )
        return ids.take(cache_indices)
