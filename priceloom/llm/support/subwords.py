"""Byte-level BPE encoding that tokenizes only distinct words and caches the results."""

import json
import os
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from priceloom.llm.support.cluster import ship_library
from priceloom.llm.support.ragged import (
    lengths_to_bounds,
    pack_sequences,
    unpack_sequences,
)

_REMEMBERED_WORDS = 200_000
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Lookup tables indexed by UTF-8 byte: cannot end a whitespace character, is an ASCII letter, and so on.
_IS_NON_SPACE_END_BYTE = ~np.isin(np.arange(256), [char[-1] for char in _WHITE_SPACE])
_IS_LETTER, _IS_GAP, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_letters, " \n", ",.:;!?")
)
# Two-byte characters with this lead byte or a higher one are never whitespace.
_NON_SPACE_LEAD_BYTE = 0xC3


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Caching encoder that produces the same ids as a byte-level BPE tokenizer, plus ``end_id`` after each text.

    Texts are split into words at boundaries that no token can span. Only cache misses are sent to the
    tokenizer, and the most frequently used words stay cached.
    """

    _words_per_call = 4096

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        added_tokens = (
            np.frombuffer(token["content"].encode(), np.uint8)
            for token in config["added_tokens"]
        )
        splits_added_token = any(
            _token_boundaries(token_bytes).any() for token_bytes in added_tokens
        )
        if (
            not is_byte_level
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or splits_added_token
        ):
            raise ValueError(
                f"{tokenizer_path} is not a byte-level BPE tokenizer that can encode word by word"
            )
        self.end_id = end_id
        added_ids = (token["id"] for token in config["added_tokens"])
        self.vocabulary_size = 1 + max(
            end_id, *config["model"]["vocab"].values(), *added_ids
        )
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, int)

    def broadcast(self, spark: SparkSession) -> Broadcast["Encoder"]:
        """Broadcast the encoder. Each Python worker gets its own copy and reuses its word cache across tasks."""
        ship_library(spark)
        return spark.sparkContext.broadcast(self)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        data, text_bounds = unpack_sequences(texts, np.uint8)
        is_boundary = _token_boundaries(data)
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)

        words = pack_sequences(data, split_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        ids, word_bounds = unpack_sequences(
            self._ids.take(cache_indices).take(words.indices), self.dtype
        )
        bounds = word_bounds[np.searchsorted(split_offsets, text_bounds)]
        self._forget_rare_words()
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses. ``words`` must be distinct."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        self._uses[hits] += 1

        misses = words.filter(cache_indices < 0)
        batch_size = self._words_per_call
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses.slice(start, batch_size))
            for start in range(0, len(misses), batch_size)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), int)])
        return cache_indices

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, recovering word bounds from the tokens' byte lengths."""
        data, word_bounds = unpack_sequences(words, np.uint8)
        # The tokenizer has per-piece overhead, so keep words concatenated wherever that does not change the ids.
        ids = self._ids_of(
            pack_sequences(data, word_bounds[~_token_boundaries(data)[word_bounds]])
        )
        return pack_sequences(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), word_bounds)
        )

    def _ids_of(self, pieces: pa.Array) -> np.ndarray:
        """Encode each piece of text independently and return the concatenated token ids."""
        strings = pieces.cast(pa.string()).to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _forget_rare_words(self) -> None:
        if len(self._words) > _REMEMBERED_WORDS * 3 // 2:
            top_k = np.sort(
                np.argpartition(-self._uses, _REMEMBERED_WORDS)[:_REMEMBERED_WORDS]
            )
            self._words, self._ids, self._uses = (
                self._words.take(top_k),
                self._ids.take(top_k),
                self._uses[top_k],
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(self.vocabulary_size, int)
        for token, token_id in self._tokenizer.get_vocab().items():
            byte_lengths[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data``, including its end, where splitting cannot change the tokens.

    It is safe to split between a non-whitespace character and a space or newline, between a letter and
    a punctuation mark, and between a single newline and a letter.
    """
    boundaries = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:] < ord("A")) + 1
    previous = data.take(candidates - 1)
    current = data.take(candidates)
    after_non_space = _IS_NON_SPACE_END_BYTE.take(previous) | (
        data.take(candidates - 2) >= _NON_SPACE_LEAD_BYTE
    )
    is_safe = (after_non_space & _IS_GAP.take(current)) | (
        _IS_LETTER.take(previous) & _IS_MARK.take(current)
    )
    boundaries[candidates] = is_safe
    line_starts = (
        candidates[is_safe & (current == ord("\n")) & (candidates < len(data) - 1)] + 1
    )
    boundaries[line_starts] = _IS_LETTER[data[line_starts]]
    return boundaries
