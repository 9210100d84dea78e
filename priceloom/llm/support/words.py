"""Dictionary-encoded words for a batch of texts, so tasks can use vectorized operations instead of per-text loops."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from priceloom.llm.support.ragged import lengths_to_bounds, range_indexes

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            lengths_to_bounds(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    def lowered(self) -> "Words":
        return Words(pc.utf8_lower(self.vocabulary), self.codes, self.bounds)

    def respaced(self, pattern: str, replacement: str) -> "Words":
        """Apply a regex replacement once per distinct word, then split the results on whitespace again."""
        subwords = Words.of(
            pc.replace_substring_regex(self.vocabulary, pattern, replacement)
        )
        lengths = np.diff(subwords.bounds)[self.codes]
        codes = subwords.codes[range_indexes(subwords.bounds[self.codes], lengths)]
        return Words(
            subwords.vocabulary, codes, lengths_to_bounds(lengths)[self.bounds]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across tasks."""
        return self.distinct_hashes().take(self.codes)

    def distinct_hashes(self) -> np.ndarray:
        """Return the hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ).view(np.int64)


def extended(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the n-gram keys extended by one word each. A unigram's key is its word hash."""
    return keys * _HASH_MULTIPLIER + hashes


def ngram_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the key of every full sliding window of ``size`` words."""
    keys = hashes
    for offset in range(1, size):
        keys = extended(keys[:-1], hashes[offset:])
    return keys


def padded_word_hashes(
    words: Words, prefix: list[int], suffix: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and their bounds, with each text padded by the ``prefix`` and ``suffix`` markers."""
    return add_boundary_markers(words.hashes(), words.bounds, prefix, suffix)


def add_boundary_markers(
    hashes: np.ndarray, bounds: np.ndarray, prefix: list[int], suffix: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`padded_word_hashes`, but for tokens that are already hashed."""
    n_texts = len(bounds) - 1
    insert_positions = np.repeat(
        np.stack([bounds[:-1], bounds[1:]], 1), [len(prefix), len(suffix)], axis=1
    )
    padded = np.insert(
        hashes,
        insert_positions.ravel(),
        np.tile(np.array(prefix + suffix, np.int64), n_texts),
    )
    return padded, bounds + np.arange(n_texts + 1) * (len(prefix) + len(suffix))
