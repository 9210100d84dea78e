"""Vectorized hashing of the words and punctuation runs in a batch of texts, computed directly on UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceloom.llm.support.ragged import (
    lengths_to_bounds,
    pack_sequences,
    range_indexes,
    unpack_sequences,
)

_GAP, _WORD, _MARK = range(3)
_ASCII_CHAR_CLASSES = bytes(
    _GAP if bytes([code]).isspace() else _WORD if bytes([code]).isalnum() else _MARK
    for code in range(256)
)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every token and the bounds of each text's tokens.

    A token is a run of letters, digits and combining marks, or a run of any other characters except ASCII whitespace.
    """
    data, text_bounds = unpack_sequences(texts, np.uint8)
    return _hash_byte_runs(data, text_bounds, _classify_bytes(data))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`token_hashes`, but split on ASCII whitespace only."""
    data, text_bounds = unpack_sequences(texts, np.uint8)
    is_non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return _hash_byte_runs(data, text_bounds, is_non_space.view(np.uint8))


def _hash_byte_runs(
    data: np.ndarray, text_bounds: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each non-whitespace run of same-class bytes within a text. Return the hashes and per-text bounds."""
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    is_non_space = classes != _GAP
    starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
    lengths = np.flatnonzero(is_boundary[1:] & is_non_space) + 1 - starts

    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = _splitmix64(windows[starts], lengths)
    long_runs = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_runs] - 1) // 8
    run_ids = long_runs.repeat(n_tail_chunks)
    offsets = 8 * range_indexes(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_hashes = _splitmix64(
        windows[starts[run_ids] + offsets], lengths[run_ids] - offsets
    )
    hashes[long_runs] += np.add.reduceat(
        tail_hashes, lengths_to_bounds(n_tail_chunks)[:-1]
    )
    return hashes.view(np.int64), np.searchsorted(starts, text_bounds)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data > 0x7F)
    if len(non_ascii):
        non_ascii_bytes = data[non_ascii]
        bounds = np.flatnonzero(
            np.concatenate([[True], non_ascii_bytes[1:] >= 0xC0, [True]])
        )
        characters = pack_sequences(non_ascii_bytes, bounds).dictionary_encode()
        is_word = pc.match_substring_regex(
            characters.dictionary.view(pa.string()), r"[\pL\pN\pM]"
        )
        dictionary_classes = np.where(
            is_word.to_numpy(zero_copy_only=False), _WORD, _MARK
        ).astype(np.uint8)
        classes[non_ascii] = dictionary_classes[characters.indices.to_numpy()].repeat(
            np.diff(bounds)
        )
    return classes


def _splitmix64(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each 8-byte chunk and its ``remaining_bytes`` in place with SplitMix64, ignoring bytes past the token."""
    chunks <<= (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
    chunks += remaining_bytes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        chunks ^= chunks >> shift
        chunks *= np.uint64(multiplier)
    chunks ^= chunks >> 31
    return chunks
