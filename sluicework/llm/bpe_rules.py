"""Pre-tokenization and merge rules for byte-level BPE tokenizers that use an end-of-word suffix."""

import heapq
import json
import unicodedata
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from sluicework.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from sluicework.llm.characters import (
    CODE_POINTS,
    JoinedTexts,
    Words,
    code_point_table,
    build_all_characters,
    run_starts,
)

# The normalizer and pre-tokenizer configuration that a tokenizer file must declare.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer file, raising ``ValueError`` if this module cannot reproduce its behavior exactly."""
    tokenizer = json.loads(Path(path).read_bytes())
    model = tokenizer["model"]
    added_tokens = tokenizer["added_tokens"]
    is_supported = (
        tokenizer["normalizer"] == {"type": "Sequence", "normalizers": NORMALIZERS}
        and tokenizer["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS}
        and tokenizer["decoder"] is None
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a lower-casing byte-pair encoding with word ends"
        )
    return tokenizer


class WordSplitter:
    """Normalizes texts and splits them into words matching ``WORD_PATTERN``.

    Character classes and case mappings come from the tokenizers library, whose Unicode version differs from Python's.
    """

    def __init__(self):
        characters = build_all_characters()
        self._classes = np.full(CODE_POINTS, _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            matches = pre_tokenizers.Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(characters)
            self._classes[code_point_table(span for _, span in matches)] = char_class

        lower = normalizers.Lowercase().normalize_str
        blocks = (
            characters[start : start + 256] for start in range(0, len(characters), 256)
        )
        mismatches = (
            c
            for block in blocks
            if lower(block) != block.lower()
            for c in block
            if lower(c) != c.lower()
        )
        # Include capital sigma, which Python lowercases differently at the end of a word.
        self._cased_otherwise = "Σ" + "".join(mismatches)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )

    def split(self, texts: list[str]) -> Words:
        joined = JoinedTexts(list(map(self._normalize, texts)))
        classes = self._classes[joined.points]
        is_start = run_starts(classes) | (classes == _NUMBER)
        apostrophes = np.flatnonzero(is_start & (joined.points == ord("'")))
        for contraction in CONTRACTIONS:
            positions = apostrophes
            for offset, character in enumerate(contraction):
                positions = positions[
                    joined.points[positions + offset] == ord(character)
                ]
            is_start[positions + 1] = False
            is_start[positions + len(contraction)] = True
        return joined.words(is_start, classes != _SPACE)

    def _normalize(self, text: str) -> str:
        """Apply NFC and lowercasing, using the much faster ``str.lower`` when it is guaranteed to match the library."""
        use_fast_path = text.isascii() or (
            unicodedata.is_normalized("NFC", text)
            and not any(map(text.__contains__, self._cased_otherwise))
        )
        return text.lower() if use_fast_path else self._normalizer.normalize_str(text)


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


class MergeRules:
    """Applies exact BPE by repeatedly merging the lowest-ranked pair, choosing the leftmost on ties."""

    LONGEST_IN_GRID = 48

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner_ids = np.array(
            [vocabulary[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._last_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in _byte_symbols()], np.int32
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        lengths = np.diff(offsets)
        ids = self._inner_ids[data]
        ids[ends - 1] = self._last_ids[data[ends - 1]]

        # Merge in place: each word's merged ids overwrite the start of its slice.
        self._merge_short(ids, starts, lengths)
        for word_idx in np.flatnonzero(lengths > self.LONGEST_IN_GRID):
            merged = self._merge_long(ids[starts[word_idx] : ends[word_idx]].tolist())
            lengths[word_idx] = len(merged)
            ids[starts[word_idx] : starts[word_idx] + len(merged)] = merged
        return to_list_array(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs without a merge rule rank last."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place as grid rows. Each step drops a column and adds the words of the new width."""
        max_width = min(lengths.max(initial=0), self.LONGEST_IN_GRID)
        words = starts[:0]
        grid = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width + 2)
            new_words = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_words), width + 2), -1, np.int32)
            new_rows[:, 1:-1] = ids[starts[new_words, None] + columns[:width]]
            words = np.append(words, new_words)
            grid = np.vstack([grid, new_rows])
            ranks = np.vstack([ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), pos]
            done = min_ranks >= len(self._merged)
            ids[starts[words[done], None] + columns[:width]] = grid[done, 1:-1]
            lengths[words[done]] = width

            keep_mask = ~done[:, None] & (columns != pos[:, None])
            grid = grid[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            words = words[~done]
            pos = pos[~done]
            merged = self._merged[min_ranks[~done]]
            rows = np.arange(len(grid))
            grid[rows, pos] = merged
            ranks[rows, pos - 1] = self._ranks(grid[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks(merged, grid[rows, pos + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long word using a heap, since the grid approach is quadratic in word length."""
        ids = [-1, *ids, -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (pair := ids[pos] << 32 | ids[next_pos[pos]]) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(1, len(ids) - 2):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair == ids[pos] << 32 | ids[next_pos[pos]]:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in ids if token >= 0]
