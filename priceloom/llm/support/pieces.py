"""SentencePiece encoding that deduplicates words so that each is tokenized only once per batch."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from priceloom.llm.support.ragged import (
    lengths_to_bounds,
    pack_sequences,
    unpack_sequences,
)

_SPACE_MARKER = "▁"


class SentencePieceEncoder:
    """Encode text to token ids with a SentencePiece model. ``spellings`` holds the bytes of each piece."""

    def __init__(self, model_path: str):
        self._model = SentencePieceProcessor(model_file=model_path)
        piece_bytes = [
            self._spelling(piece_id) for piece_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.adds_space = self._model.normalize("a").startswith(_SPACE_MARKER)
        self._by_word = self.adds_space and not any(
            re.search(rb"[^ ] ", piece) for piece in piece_bytes
        )

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all strings and the bounds of each string."""
        data, text_bounds = unpack_sequences(strings, np.uint8)
        spaces = (
            _find_single_spaces(data, text_bounds)
            if self._by_word
            else np.zeros(0, np.int64)
        )
        split_points = np.sort(np.concatenate([text_bounds, spaces]))
        # The model prepends a space to every input, so drop the spaces between words.
        words = pack_sequences(
            np.delete(data, spaces),
            split_points - np.searchsorted(spaces, split_points),
        ).dictionary_encode()
        encoded = self._model.encode(
            words.dictionary.cast(pa.string()).to_pylist(), num_threads=1
        )
        lengths = np.fromiter(map(len, encoded), np.int64)
        ids_by_word = pack_sequences(
            np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_bounds(lengths)
        )
        ids, word_bounds = unpack_sequences(ids_by_word.take(words.indices), "<u4")
        return ids, word_bounds[np.searchsorted(split_points, text_bounds)]

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARKER, " ").encode()


def _find_single_spaces(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces guaranteed to lie between two visible characters of the same text."""
    is_space = np.append(data == ord(" "), False)
    is_space[text_bounds] = is_space[text_bounds - 1] = False
    offsets = np.flatnonzero(is_space)
    before = data[offsets - 1]
    after = data[offsets + 1]
    return offsets[
        (before > ord(" "))
        & (before != _SPACE_MARKER.encode()[-1])
        & (after > ord(" "))
    ]
