"""Dictionary-encoded tokens for a batch of texts, so that per-token operations run once per distinct token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.tasks import to_flat_buffer, from_flat_buffer

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN]"
_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() or chr(byte) == "_" else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Token occurrences sorted by row: text ``rows[n]`` contains the token ``vocabulary[numbers[n]]``."""

    vocabulary: pa.Array
    rows: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into lowercase runs of letters, digits and underscores, in order. Nulls yield no tokens."""
        content, offsets = to_flat_buffer(
            pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " "))
        )
        normalized = from_flat_buffer(
            np.frombuffer(
                content.tobytes().translate(_SEPARATOR_TO_SPACE_TABLE), np.uint8
            ),
            offsets,
        )
        token_lists = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        encoded = token_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.string())
        tokens = cls(
            vocabulary,
            token_lists.value_parent_indices().to_numpy(),
            encoded.indices.to_numpy(),
        )
        return tokens.among(pc.not_equal(vocabulary, ""))

    def among(self, vocabulary_mask: pa.Array) -> TokenizedTexts:
        """Filter to the tokens whose vocabulary entry is selected by ``vocabulary_mask``."""
        keep_entry = vocabulary_mask.to_numpy(zero_copy_only=False)
        keep_token = keep_entry[self.numbers]
        return TokenizedTexts(
            self.vocabulary.filter(vocabulary_mask),
            self.rows[keep_token],
            (np.cumsum(keep_entry) - 1)[self.numbers[keep_token]],
        )

    def respelt(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Replace the vocabulary entry by entry, merging entries that become equal."""
        encoded = vocabulary.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, self.rows, encoded.indices.to_numpy()[self.numbers]
        )

    def counted(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return each text's distinct tokens and their counts within that text."""
        packed_pairs, counts = np.unique(
            self.rows << 32 | self.numbers, return_counts=True
        )
        return (
            TokenizedTexts(
                self.vocabulary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
            ),
            counts,
        )
