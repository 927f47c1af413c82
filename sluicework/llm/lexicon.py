"""A minimal acyclic finite-state transducer from words to token ids, stored in a single memory-mapped file.

Each arc consumes a byte and emits the common prefix of the remaining ids of all words reachable through it. Emitting
ids as early as possible leaves most suffixes with no output, so they can share states (Mihov and Maurel, "Direct
Construction of Minimal Acyclic Subsequential Transducers", CIAA 2000).
"""

from bisect import bisect_right
from collections.abc import Mapping
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from sluicework.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
    unnest,
)

TokenIds = tuple[int, ...]

_EMPTY_OUTPUT = 0
_NOT_FINAL = -1
# Number of 64-bit blocks in each state's bitmap of outgoing arc bytes.
_PARTS = 4


def compile_lexicon(entries: Mapping[bytes, TokenIds]) -> bytes:
    """Compile a mapping of words to token ids into a serialized lexicon."""
    words = sorted(entries)
    ids = [entries[word] for word in words]
    outputs: dict[TokenIds, int] = {(): _EMPTY_OUTPUT}
    states: dict[tuple[int, ...], int] = {}

    def build_state(start: int, end: int, depth: int, num_emitted: int) -> int:
        """Return the state id for ``words[start:end]`` after their shared ``depth`` bytes and ``num_emitted`` ids."""
        signature = [_NOT_FINAL]
        if start < end and len(words[start]) == depth:
            signature = [outputs.setdefault(ids[start][num_emitted:], len(outputs))]
            start += 1
        while start < end:
            byte = words[start][depth]
            stop = bisect_right(words, byte, start, end, key=itemgetter(depth))
            prefix = ids[start] if stop == start + 1 else commonprefix(ids[start:stop])
            output = outputs.setdefault(prefix[num_emitted:], len(outputs))
            signature += byte, output, build_state(start, stop, depth + 1, len(prefix))
            start = stop
        return states.setdefault(tuple(signature), len(states))

    build_state(0, len(words), 0, 0)
    return _serialize(list(states), list(outputs))


def _serialize(states: list[tuple[int, ...]], outputs: list[TokenIds]) -> bytes:
    """Serialize to a single-row Arrow IPC file with one array per column. The last state is the start state."""
    byte, output, target = (
        np.fromiter((n for state in states for n in state[1:]), np.int32)
        .reshape(-1, 3)
        .T
    )
    block = (
        offsets_to_parent_indices(
            lengths_to_offsets([len(state) // 3 for state in states])
        )
        * _PARTS
        + byte // 64
    )
    bitmap = np.zeros(len(states) * _PARTS, np.uint64)
    np.bitwise_or.at(bitmap, block, np.uint64(1) << (byte % 64).astype(np.uint64))
    arrays = {
        "bitmap": pa.array(bitmap),
        "first_arc": pa.array(lengths_to_offsets(np.bitwise_count(bitmap)), pa.int32()),
        "arc_output": pa.array(output),
        "arc_target": pa.array(target),
        "final_output": pa.array([state[0] for state in states], pa.int32()),
        "outputs": pa.array(outputs, pa.list_(pa.int32())),
    }
    batch = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled lexicon. The file is memory-mapped and read zero-copy, so workers on one host share its pages."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._bitmap = batch["bitmap"].values.to_numpy()
        self._first_arc = batch["first_arc"].values.to_numpy()
        self._arc_output = batch["arc_output"].values.to_numpy()
        self._arc_target = batch["arc_target"].values.to_numpy()
        self._final_output = batch["final_output"].values.to_numpy()
        self._outputs = batch["outputs"].values
        self.state_count = len(self._final_output)

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found, and their token ids. Vectorized across words, one byte per step."""
        data, offsets = get_bytes_and_offsets(words)
        found = np.zeros(len(words), bool)
        word_idx, position = np.arange(len(words)), offsets[:-1]
        state = np.full(len(words), self.state_count - 1)
        word_idx_chunks = [word_idx[:0]]
        output_chunks = [word_idx[:0]]

        def emit(word_idx: np.ndarray, output: np.ndarray) -> None:
            word_idx_chunks.append(word_idx[output > _EMPTY_OUTPUT])
            output_chunks.append(output[output > _EMPTY_OUTPUT])

        while len(word_idx):
            at_end = position == offsets[word_idx + 1]
            final_output = self._final_output[state[at_end]]
            found[word_idx[at_end]] = final_output != _NOT_FINAL
            emit(word_idx[at_end], final_output)

            active = np.flatnonzero(~at_end)
            has_arc, arc = self._arcs(state[active], data[position[active]])
            active = active[has_arc]
            word_idx, position, state = (
                word_idx[active],
                position[active] + 1,
                self._arc_target[arc],
            )
            emit(word_idx, self._arc_output[arc])

        word_idx, output = np.concatenate(word_idx_chunks), np.concatenate(
            output_chunks
        )
        word_idx, output = word_idx[found[word_idx]], output[found[word_idx]]
        ids, id_offsets = unnest(
            self._outputs.take(output[np.argsort(word_idx, kind="stable")])
        )
        return found, to_list_array(
            ids,
            id_offsets[
                lengths_to_offsets(np.bincount(word_idx, minlength=len(words))[found])
            ],
        )

    def _arcs(
        self, state: np.ndarray, byte: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the states that have an arc for their input byte, and the indices of those arcs."""
        block = state * _PARTS + (byte >> 6)
        bit = np.uint64(1) << (byte & 63)
        bitmap = self._bitmap[block]
        has_arc = (bitmap & bit) != 0
        return (
            has_arc,
            (self._first_arc[block] + np.bitwise_count(bitmap & (bit - 1)))[has_arc],
        )
