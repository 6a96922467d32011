r"""Vectorized pre-tokenization for byte-level BPE. Merges never cross word boundaries.

The boundaries match those of the regex
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but are computed from character classes for a whole chunk at once.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# One example per character class (letter, digit, whitespace, other). Its index is the class id.
_CLASS_EXAMPLES = "a0\n!"
_SPACE = _CLASS_EXAMPLES.index("\n")


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [len(split(example + chr(code_point))) for example in _CLASS_EXAMPLES].index(
        1
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    ascii_table = bytes(map(_classify_code_point, range(128))).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
    classes[non_ascii] = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()]
    )[inverse][char_indices]
    return classes


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start offset of each word in UTF-8 ``data``, followed by the final end offset.

    Each special token is a single word and acts as a text boundary for the adjacent words.
    """
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_text_boundary[special_spans.ravel()] = True
    classes = _classify_bytes(data)
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. An ASCII space prefixes the word.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_word_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_word_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + len(contraction)] = True

    for start, end in special_spans:
        is_word_boundary[start + 1 : end] = False
    return np.flatnonzero(is_word_boundary)


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    content, spans = data.tobytes(), []
    if present := [token for token in special_tokens if token in content]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)
