"""Vectorized word splitting for batches of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from sluicework.llm.batches import to_binary_array, lengths_to_offsets

CODE_POINTS = 0x110000
# All Unicode letters, numbers and whitespace are in the first four planes.
SCRIPT_CODE_POINTS = 0x40000
SURROGATES = slice(0xD800, 0xE000)


def build_all_characters() -> str:
    """Return the first four Unicode planes as a string indexed by code point, with surrogates replaced by NUL."""
    code_points = np.arange(SCRIPT_CODE_POINTS, dtype="<u4")
    code_points[SURROGATES] = 0
    return code_points.tobytes().decode("utf-32-le")


def code_point_table(spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """Build a boolean lookup table of the code points covered by the half-open spans."""
    table = np.zeros(CODE_POINTS, bool)
    for start, end in spans:
        table[start:end] = True
    return table


def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    return code_point_table(
        match.span() for match in regex.finditer(f"{pattern}+", build_all_characters())
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.BinaryArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))


class JoinedTexts:
    """Texts concatenated into one code point array, ``points``, with a newline after each text."""

    def __init__(self, texts: list[str]):
        self._joined = "\n".join([*texts, ""])
        self.points = np.frombuffer(self._joined.encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])

    def words(self, is_start: np.ndarray, is_word_char: np.ndarray) -> Words:
        """Split before each character marked in ``is_start``, keeping segments that begin with a word character."""
        starts = np.flatnonzero(is_start)
        is_word = is_word_char[starts]
        utf8 = np.frombuffer(self._joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero((utf8 & 0xC0) != 0x80)
        return Words.of(
            to_binary_array(utf8, byte_offsets[starts]).filter(is_word),
            np.searchsorted(starts[is_word], self.offsets),
        )
