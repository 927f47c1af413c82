"""Document fingerprints that support paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests (Eppstein et al., "What's the
Difference? Efficient Set Reconciliation without Prior Context", SIGCOMM 2011). Subtracting two tables cancels the
shared digests, regardless of document length. The remainder is decoded by peeling: a pure cell holds exactly one
digest, and removing that digest from its other cells can make them pure in turn. Decoding fails if the difference is
too large for the table.

A paragraph is a non-blank line with surrounding whitespace stripped. Order is ignored, but duplicates are counted.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, named_struct
from xxhash import xxh64_intdigest

from sluicework.llm.batches import (
    as_bytes,
    make_chunked_udf,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    unnest,
    text_or_empty,
)
from sluicework.llm.characters import run_starts

DEFAULT_NUM_CELLS = 24
GROWTH_FACTOR = 4

_NUM_HASHES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("checks", "<u4"), ("digests", "<u8")])
_DIFF_SCHEMA = (
    "removed: array<bigint>, added: array<bigint>, likeness: double, cells: int"
)


def paragraph_digests(text: bytes) -> list[int]:
    """Hash each paragraph with XXH64, seeded with its number of previous occurrences."""
    paragraph_counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    return [
        xxh64_intdigest(paragraph, seed)
        for paragraph, count in paragraph_counts.items()
        for seed in range(count)
    ]


def fingerprint(text: Column | str, cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a text's serialized IBLT, 16 bytes per cell. Equal texts give equal fingerprints; null gives all zeros."""
    _validate_cell_count(cells)
    return make_chunked_udf(
        lambda texts: _serialize_tables(_build_iblts(_compute_digests(texts), cells)),
        "binary",
    )(text_or_empty(text))


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints without the source texts. See :func:`compare_versions` for the diff fields.

    Returns null if either is null, their sizes differ, or decoding fails. In that case, compare the texts or use larger
    fingerprints.
    """

    def compute_diffs(pairs: pa.StructArray) -> pa.StructArray:
        old, new = (as_bytes(side.fill_null(b"")) for side in pairs.flatten())
        sizes = np.array(
            [
                len(left) if len(left) == len(right) else 0
                for left, right in zip(old, new, strict=True)
            ]
        )
        decoded_rows, diff_batches = [], []
        for size in np.unique(
            sizes[(sizes > 0) & (sizes % (_NUM_HASHES * _CELL_DTYPE.itemsize) == 0)]
        ):
            rows = np.flatnonzero(sizes == size)
            tables = (
                np.stack([np.frombuffer(side[row], _CELL_DTYPE) for row in rows])
                for side in (old, new)
            )
            is_decoded, diffs = _reconcile(*tables)
            decoded_rows.append(rows[is_decoded])
            diff_batches.append(diffs.filter(is_decoded))
        return _scatter_diffs(decoded_rows, diff_batches, len(pairs))

    pair = named_struct(lit("old"), old, lit("new"), new)
    return make_chunked_udf(compute_diffs, f"struct<{_DIFF_SCHEMA}>")(pair)


def compare_versions(versions: Column | str, cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a struct for each text in an array, with its ``fingerprint`` and its diff against the first text.

    ``removed`` and ``added`` are the sorted digests of the differing paragraphs, and ``likeness`` is the Jaccard
    similarity of the paragraphs (1 if neither text has any). If decoding fails, both tables are rebuilt
    ``GROWTH_FACTOR`` times as large until it succeeds; the ``cells`` field is the final size. Null texts and arrays are
    treated as empty.
    """
    _validate_cell_count(cells)
    return make_chunked_udf(
        partial(_compare_version_batch, cells),
        f"array<struct<fingerprint: binary, {_DIFF_SCHEMA}>>",
    )(versions)


def _validate_cell_count(cells: int) -> None:
    if cells < _NUM_HASHES or cells % _NUM_HASHES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_HASHES}"
        )


def _compare_version_batch(cells: int, versions: pa.ListArray) -> pa.ListArray:
    offsets = lengths_to_offsets(versions.value_lengths().fill_null(0).to_numpy())
    digests = _compute_digests(versions.flatten().fill_null(""))
    baseline_rows = offsets[offsets_to_parent_indices(offsets)]
    new = fingerprints = _build_iblts(digests, cells)
    old, pending_rows, decoded_rows, diff_batches = (
        fingerprints[baseline_rows],
        np.arange(len(digests)),
        [],
        [],
    )
    while len(pending_rows):
        is_decoded, diffs = _reconcile(old, new)
        decoded_rows.append(pending_rows[is_decoded])
        diff_batches.append(diffs.filter(is_decoded))
        pending_rows, cells = pending_rows[~is_decoded], cells * GROWTH_FACTOR
        old, new = (
            _build_iblts(digests.take(rows), cells)
            for rows in (baseline_rows[pending_rows], pending_rows)
        )
    diffs = _scatter_diffs(decoded_rows, diff_batches, len(digests))
    field_names = ["fingerprint", *diffs.type.names]
    return to_list_array(
        pa.StructArray.from_arrays(
            [_serialize_tables(fingerprints), *diffs.flatten()], field_names
        ),
        offsets,
    )


def _scatter_diffs(
    rows: list[np.ndarray], diff_batches: list[pa.StructArray], num_rows: int
) -> pa.StructArray:
    """Scatter batches of diffs back to their original row positions, leaving the other rows null."""
    empty = np.zeros((0, _NUM_HASHES), _CELL_DTYPE)
    rows = np.concatenate([np.arange(0), *rows])
    diffs = pa.concat_arrays([_reconcile(empty, empty)[1], *diff_batches])
    diff_indices = np.full(num_rows, -1)
    diff_indices[rows] = np.arange(len(rows))
    return diffs.take(pa.array(diff_indices, mask=diff_indices < 0))


def _compute_digests(texts: pa.Array) -> pa.ListArray:
    return pa.array(map(paragraph_digests, as_bytes(texts)), pa.list_(pa.uint64()))


def _build_iblts(digests: pa.ListArray, cells: int) -> np.ndarray:
    """Build one IBLT per list of digests."""
    values, offsets = unnest(digests)
    tables = np.zeros((len(digests), cells), _CELL_DTYPE)
    _update_cells(
        tables,
        offsets_to_parent_indices(offsets),
        values,
        np.ones(len(values), np.int32),
    )
    return tables


def _serialize_tables(tables: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        tables.ravel().view(np.uint8),
        np.arange(len(tables)) * tables.shape[1] * _CELL_DTYPE.itemsize,
    )


def _splitmix64(digests: np.ndarray, salt: int) -> np.ndarray:
    """Salt the digests and apply the SplitMix64 finalizer."""
    mixed = digests + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return _splitmix64(digests, 1).astype(np.uint32)


def _get_cell_indices(digests: np.ndarray, cells: int) -> np.ndarray:
    """Hash each digest to one cell per subtable. The table size salts the hash, so resizing redistributes digests."""
    subtable_size = cells // _NUM_HASHES
    return np.stack(
        [
            (_splitmix64(digests, cells + n) % subtable_size).astype(np.int64)
            + n * subtable_size
            for n in range(_NUM_HASHES)
        ]
    )


def _update_cells(
    tables: np.ndarray, table_ids: np.ndarray, digests: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Insert digests in place, or delete those with a count of -1. Return the flat indices of the updated cells."""
    cell_indices = (
        table_ids * tables.shape[1] + _get_cell_indices(digests, tables.shape[1])
    ).ravel()
    cells = tables.ravel()
    np.add.at(cells["count"], cell_indices, np.tile(counts, _NUM_HASHES))
    np.bitwise_xor.at(
        cells["checks"], cell_indices, np.tile(_compute_checksums(digests), _NUM_HASHES)
    )
    np.bitwise_xor.at(cells["digests"], cell_indices, np.tile(digests, _NUM_HASHES))
    return cell_indices


def _reconcile(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
    """Subtract and decode a batch of IBLT pairs. Return a mask of the fully decoded pairs, and each pair's diff."""
    num_tables, num_cells = new.shape
    residual = new.copy()
    residual["count"] -= old["count"]
    residual["checks"] ^= old["checks"]
    residual["digests"] ^= old["digests"]
    table_ids, entries = _peel(residual)

    order = np.lexsort([entries["digests"].view(np.int64), table_ids])
    table_ids, entries = table_ids[order], entries[order]
    removed, added = (
        to_list_array(
            entries["digests"][mask].view(np.int64),
            lengths_to_offsets(np.bincount(table_ids[mask], minlength=num_tables)),
        )
        for mask in (entries["count"] < 0, entries["count"] > 0)
    )
    diff_sizes = np.bincount(table_ids, minlength=num_tables)
    union_sizes = (
        (old["count"].sum(axis=1) + new["count"].sum(axis=1)) // _NUM_HASHES
        + diff_sizes
    ) // 2
    fields = [
        removed,
        added,
        1 - diff_sizes / np.maximum(union_sizes, 1),
        np.full(num_tables, num_cells, np.int32),
    ]
    is_decoded = (residual == np.zeros((), _CELL_DTYPE)).all(axis=1)
    return is_decoded, pa.StructArray.from_arrays(
        fields, ["removed", "added", "likeness", "cells"]
    )


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remove all recoverable digests in place. Return each digest's table index and the pure cell it came from."""
    num_cells, cells = tables.shape[1], tables.ravel()
    candidates = np.arange(len(cells))
    table_ids = [np.arange(0)]
    entries = [cells[:0]]
    # Each pass empties a cell in every table that can still be peeled, so num_cells passes suffice.
    for _ in range(num_cells):
        candidates = candidates[np.abs(cells["count"][candidates]) == 1]
        candidate_cells = cells[candidates]
        hashes_to_cell = (
            _get_cell_indices(candidate_cells["digests"], num_cells)
            == candidates % num_cells
        ).any(axis=0)
        pure_indices = candidates[
            hashes_to_cell
            & (
                candidate_cells["checks"]
                == _compute_checksums(candidate_cells["digests"])
            )
        ]
        if not len(pure_indices):
            break
        pure_indices = pure_indices[
            np.lexsort([cells["digests"][pure_indices], pure_indices // num_cells])
        ]
        pure_indices = pure_indices[
            run_starts(pure_indices // num_cells)
            | run_starts(cells["digests"][pure_indices])
        ]
        table_ids.append(pure_indices // num_cells)
        entries.append(cells[pure_indices])
        candidates = _update_cells(
            tables, table_ids[-1], entries[-1]["digests"], -entries[-1]["count"]
        )
    return np.concatenate(table_ids), np.concatenate(entries)
