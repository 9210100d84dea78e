"""Byte-level BPE encoding and decoding, using forced token boundaries to speed up encoding.

Every merge produces a vocabulary token, so two bytes that are never adjacent in any token can never be merged,
and there is always a token boundary between them. Texts are split at these boundaries and at those of the
pre-tokenizer's word pattern. The resulting fragments are independent, so they are deduplicated and encoded once
per batch, and their ids are concatenated. Neither encoding nor decoding requires a shuffle.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from priceloom.llm.merges import MergeRules
from priceloom.llm.support.cluster import broadcast_value
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    gather_sequences,
    pack_sequences,
    range_indexes,
    unpack_sequences,
)
from priceloom.llm.support.subwords import Encoder
from priceloom.llm.support.word_starts import find_word_starts

ID_DTYPE = np.dtype("<u4")

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
# Long texts are processed in slices of roughly this size, each ending just before a space that follows a word.
_SLICE_BYTES = 4 << 20
_SLICE_BOUNDARY_PATTERN = re.compile(rb"(?<=[!-~]) ")


class BytePairCodec:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    If ``special_tokens`` is true, a string such as ``<|endoftext|>`` inside a text is encoded as a single id.
    Otherwise it is treated as ordinary text.
    """

    adds_space = False

    def __init__(self, tokenizer_path: str, special_tokens: bool = True):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        vocabulary = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeRules(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ]
        )
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
            ID_DTYPE,
        )

        id_to_bytes = {token["id"]: token["content"].encode() for token in added_tokens}
        learned_tokens = {
            id_: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, id_ in vocabulary.items()
            if id_ not in id_to_bytes
        }
        self._can_join = np.zeros(1 << 16, bool)
        self._can_join[
            [
                left << 8 | right
                for token in learned_tokens.values()
                for left, right in pairwise(token)
            ]
        ] = True
        id_to_bytes |= learned_tokens
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

        added_ids = [
            token["id"]
            for token in added_tokens
            if special_tokens or not token["special"]
        ]
        added_ids.sort(key=lambda id_: -len(id_to_bytes[id_]))
        self._whole_texts = pa.array(
            [id_to_bytes[id_] for id_ in added_ids], pa.binary()
        )
        self._whole_ids = pack_sequences(
            np.array(added_ids, ID_DTYPE), np.arange(len(added_ids) + 1)
        )
        self._whole_pattern = (
            re.compile(b"|".join(re.escape(id_to_bytes[id_]) for id_ in added_ids))
            if added_ids
            else None
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over the adjacent byte pairs in ``data`` that is true where no token contains the pair."""
        return ~self._can_join.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        data, text_bounds = unpack_sequences(strings, np.uint8)
        id_chunks = [np.zeros(0, ID_DTYPE)]
        bounds = np.zeros_like(text_bounds)
        for start, stop in _iter_slices(data):
            local_text_bounds = np.clip(text_bounds, start, stop) - start
            split_points = self._cuts(data[start:stop], local_text_bounds)
            fragments = pack_sequences(
                data[start:stop], split_points
            ).dictionary_encode()
            ids, fragment_bounds = unpack_sequences(
                self._encode_each(fragments.dictionary).take(fragments.indices),
                ID_DTYPE,
            )
            id_chunks.append(ids)
            bounds += fragment_bounds[np.searchsorted(split_points, local_text_bounds)]
        return np.concatenate(id_chunks), bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each id sequence to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        valid_indices = np.flatnonzero(ids < len(self.spellings))
        byte_strings = gather_sequences(
            self.spellings, ids[valid_indices], np.searchsorted(valid_indices, bounds)
        )
        return pa.array(
            [content.decode(errors="replace") for content in byte_strings.to_pylist()],
            pa.string(),
        )

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the fragment bounds for the texts delimited by ``text_bounds``. Each added token is one fragment."""
        starts, stops = self._added_tokens(data, text_bounds)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[np.concatenate([text_bounds, starts, stops])] = True
        is_split_point = find_word_starts(data, is_hard_boundary)
        is_split_point[1:-1] |= self.forced_cuts(data)
        is_split_point[range_indexes(starts + 1, stops - starts - 1)] = False
        return np.flatnonzero(is_split_point)

    def _added_tokens(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        text_spans = pairwise(text_bounds.tolist()) if self._whole_pattern else ()
        token_spans = [
            match.span()
            for start, stop in text_spans
            for match in self._whole_pattern.finditer(data, start, stop)
        ]
        return np.array(token_spans, np.int64).reshape(-1, 2).T

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of each fragment."""
        data, bounds = unpack_sequences(fragments, np.uint8)
        merged = pack_sequences(*self._merges.apply(self._byte_ids[data], bounds))
        return pc.coalesce(
            self._whole_ids.take(pc.index_in(fragments, self._whole_texts)), merged
        )


class DocumentEncoder:
    """Codec wrapper that appends ``end_id`` to each text's ids. Can be used in place of an ``Encoder``."""

    def __init__(self, codec: BytePairCodec, end_id: int):
        self._codec = codec
        self.end_id = end_id
        self.vocabulary_size = max(len(codec.spellings), end_id + 1)
        self.dtype = np.dtype("<u2") if self.vocabulary_size <= 1 << 16 else ID_DTYPE

    def broadcast(self, spark: SparkSession) -> Broadcast["DocumentEncoder"]:
        return broadcast_value(spark, self)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        ids, bounds = self._codec.encode(strings)
        return np.insert(
            ids.astype(self.dtype), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))


class _BatchMergeEncoder(Encoder):
    """An ``Encoder`` that batch-encodes unseen words with a codec, which is faster than encoding them one by one."""

    _words_per_call = 32_768

    def __init__(self, tokenizer_path: str, end_id: int):
        super().__init__(tokenizer_path, end_id)
        self._codec = BytePairCodec(tokenizer_path)
        self._token_bytes = pc.binary_length(self._codec.spellings).to_numpy()

    def _ids_of(self, pieces: pa.Array) -> np.ndarray:
        return self._codec.encode(pieces)[0].astype(self.dtype)


def create_encoder(tokenizer_path: str, end_id: int) -> Encoder:
    """Create an ``Encoder`` that delegates unseen words to a codec, unless the tokenizer uses unsupported options."""
    is_plain = _is_plain_byte_level(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return (_BatchMergeEncoder if is_plain else Encoder)(tokenizer_path, end_id)


def encode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize every row, including duplicates, returning ``doc_id``, ``n_tokens`` and the ``ids`` array.

    A null or empty text has no ids. Invalid UTF-8 bytes are replaced with U+FFFD.
    When pairs have the same merge rank, the leftmost is merged first.
    """
    texts_df = texts(documents).withColumn("text", make_valid_utf8("text"))
    encode = partial(_encode_batches, broadcast_value(documents.sparkSession, codec))
    return texts_df.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    broadcast_codec = broadcast_value(encoded_df.sparkSession, codec)

    @arrow_udf("string")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        bounds = lengths_to_bounds(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        packed = pa.record_batch(
            {
                "ids": pack_sequences(
                    sequences.flatten().fill_null(-1).to_numpy(), bounds
                )
            }
        )
        return pa.concat_arrays(
            broadcast_codec.value.decode(*unpack_sequences(block["ids"], ID_DTYPE))
            for block in iter_blocks([packed], "ids")
        )

    return encoded_df.withColumn("text", decode_ids(col("ids").try_cast("array<int>")))


def _encode_batches(
    codec: Broadcast[BytePairCodec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        ids, bounds = codec.value.encode(block["text"])
        id_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32))
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_tokens": np.diff(bounds), "ids": id_lists}
        )


def _iter_slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        boundary_match = _SLICE_BOUNDARY_PATTERN.search(data, start + _SLICE_BYTES)
        stop = boundary_match.start() if boundary_match else len(data)
        yield start, stop
        start = stop


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokenization depends only on the word pattern, the merges and literal added tokens."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            _SLICE_BOUNDARY_PATTERN.search(token["content"].encode())
            for token in config["added_tokens"]
        ),
    ]
    is_byte_level = (
        model.get("type") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    return (
        is_byte_level
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and not any(unsupported_options)
    )
