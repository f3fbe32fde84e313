"""Vectorised pre-tokenization for byte-level BPE.

A pre-token is an English contraction; a run of letters, numbers or other symbols with at most one leading
space; or a run of whitespace, excluding its last character if more text follows.
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np

from tripmart.llm.arrays import Ragged, concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, using the tokenizers library to match its Unicode version."""
    from tokenizers import Regex, normalizers

    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = normalizers.Replace(Regex(exclude_pattern), "")
        for chunk in np.array_split(code_points, 64):
            class_chars = class_filter.normalize_str(
                chunk.tobytes().decode("utf-32-le")
            )
            classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def pretoken_bounds(
    texts: Ragged, classes: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return each pre-token's start offset, plus the final end offset. Each added token is its own pre-token."""
    n_bytes = len(texts.values)
    data = np.append(texts.values, np.zeros(4, np.uint8))
    byte_classes, widths = _classify_characters(data, classes)
    added_spans = _find_added_tokens(texts, added_tokens)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[texts.offsets] = is_boundary[added_spans.reshape(-1)] = True

    is_start = is_boundary.copy()
    is_start[1:] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))
    spaces = np.flatnonzero((byte_classes == _SPACE) & (widths > 0) & ~is_start)
    next_offsets = spaces + widths[spaces]
    is_start[
        spaces[(byte_classes[next_offsets] != _SPACE) & ~is_boundary[next_offsets]]
    ] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_start[: n_bytes + 1])


def _classify_characters(
    data: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class and UTF-8 width for each byte. Continuation bytes have width 0."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:128].tobytes() + bytes([_OTHER]) * 128),
        np.uint8,
    )
    widths = (data < 0x80).view(np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    widths[lead_offsets] = lead_widths
    for width in (2, 3, 4):
        starts = lead_offsets[lead_widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        char_classes = classes.take(code_points, mode="clip")
        for offset in range(width):
            byte_classes[starts + offset] = char_classes
    return byte_classes, widths


def _find_added_tokens(texts: Ragged, added_tokens: Collection[bytes]) -> np.ndarray:
    """Return the (start, stop) span of each added token in the texts, preferring the longest match."""
    spans = []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    data = texts.values.tobytes()
    if added_tokens and pattern.search(data):
        for start, stop in zip(texts.offsets, texts.offsets[1:]):
            spans += (match.span() for match in pattern.finditer(data, start, stop))
    return np.array(spans, np.int64).reshape(-1, 2)
