r"""Vectorized detection of a byte-level pre-tokenizer's word boundaries in a batch of texts.

The words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Contraction suffixes, each of which forms a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SIGN, _GAP = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
_char_class_cache = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def find_word_starts(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data``, including its end, where a word starts.

    ``is_text_boundary`` marks the offsets where one text ends and the next begins.
    """
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = _classify_code_points(code_points)
    text_boundaries = is_text_boundary[offsets]
    starts = text_boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # The last character of a whitespace run is a separate word, unless it is a space, which prefixes the next word.
    whitespace_ends = np.flatnonzero(
        (classes[:-1] == _GAP) & (classes[1:] != _GAP) & ~text_boundaries[1:-1]
    )
    starts[whitespace_ends] = True
    starts[whitespace_ends[code_points[whitespace_ends] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~text_boundaries[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True

    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = starts
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points, probing the pre-tokenizer for uncached ones because Unicode versions differ on letters."""
    classes = _char_class_cache.take(code_points)
    uncached = np.unique(code_points[classes == _UNSEEN]).tolist()
    if not uncached:
        return classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in uncached:
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _GAP)
    return _char_class_cache.take(code_points)
