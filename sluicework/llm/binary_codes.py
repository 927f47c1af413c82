"""One-bit quantization of unit vectors, giving unbiased inner product estimates with known error bounds.

Implements RaBitQ (Gao and Long, SIGMOD 2024). A vector is randomly rotated and quantized to its signs. Its correction
factor is the inner product of the vector with that code. The inner product of the code with a query vector, divided by
the factor, is an unbiased estimate of the true inner product. The query vector is quantized to four bits per coordinate
with stochastic rounding, which is also unbiased.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicework.llm.batches import to_binary_array, get_bytes_and_offsets

CODE_TYPE = (
    "struct<signs: binary, factor: float, levels: binary, low: float, step: float>"
)

_MIN_WIDTH = 64
_ROTATION_ROUNDS = 4
_MAX_QUANTIZATION_LEVEL = 15


def rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Pad rows to a power of two and apply a shared rotation: rounds of random sign flips and Hadamard transforms."""
    count = len(vectors)
    width = max(_MIN_WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
    # A Hadamard matrix is the Kronecker product of two smaller ones, applied to the vector reshaped as a matrix.
    height = 1 << (width.bit_length() // 2)
    left = _build_hadamard_matrix(height)
    right = _build_hadamard_matrix(width // height)
    rotated = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).reshape(
        count, height, -1
    )
    for _ in range(_ROTATION_ROUNDS):
        rotated = left @ (rotated * rng.choice((-1.0, 1.0), rotated.shape[1:])) @ right
    return rotated.reshape(count, width)


def _build_hadamard_matrix(size: int) -> np.ndarray:
    index = np.arange(size)
    return np.where(
        np.bitwise_count(index[:, None] & index) % 2, -1.0, 1.0
    ) / math.sqrt(size)


def encode(unit_vectors: np.ndarray, rng: np.random.Generator) -> pa.StructArray:
    """Quantize unit vectors to codes. Codes are comparable only if they were created from the same RNG state."""
    rotated = rotate(unit_vectors, rng)
    low = rotated.min(axis=1)
    step = np.maximum(
        (rotated.max(axis=1) - low) / _MAX_QUANTIZATION_LEVEL, np.finfo(np.float32).tiny
    )
    dithered = (rotated - low[:, None]) / step[:, None] + rng.random(rotated.shape[1])
    levels = np.minimum(dithered, _MAX_QUANTIZATION_LEVEL).astype(np.uint8)
    fields = {
        "signs": _rows_as_bytes(np.packbits(rotated > 0, axis=1)),
        "factor": pa.array(
            np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]), pa.float32()
        ),
        "levels": _rows_as_bytes(levels[:, 0::2] << 4 | levels[:, 1::2]),
        "low": pa.array(low, pa.float32()),
        "step": pa.array(step, pa.float32()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _rows_as_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        np.ascontiguousarray(matrix).ravel(), np.arange(len(matrix)) * matrix.shape[1]
    )


class Codes(NamedTuple):
    """Unpacked codes of equal width, with one row per vector."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.StructArray) -> "Codes":
        signs, levels = (
            get_bytes_and_offsets(packed.field(name))[0].reshape(len(packed), -1)
            for name in ("signs", "levels")
        )
        factor, low, step = (
            packed.field(name).to_numpy() for name in ("factor", "low", "step")
        )
        levels = np.stack(
            [levels >> 4, levels & _MAX_QUANTIZATION_LEVEL], axis=2
        ).reshape(len(packed), -1)
        return cls(
            np.unpackbits(signs, axis=1) * np.float32(2) - 1,
            factor,
            levels.astype(np.float32),
            low,
            step,
        )

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Estimate the pairwise inner products between these vectors (rows) and ``queries`` (columns)."""
        products = (self.signs @ queries.levels.T) * queries.step + self.signs.sum(
            axis=1
        )[:, None] * queries.low
        return products / (math.sqrt(self.signs.shape[1]) * self.factor[:, None])

    def deviations(self, queries: "Codes", min_cosine: float) -> np.ndarray:
        """Bound the standard deviation of each estimate, for pairs whose true similarity is at least ``min_cosine``."""
        sign_variance = (
            np.maximum(1 - self.factor**2, 0)
            * (1 - min_cosine**2)
            / (self.signs.shape[1] - 1)
        )
        rounding_variance = queries.step**2 / 4
        return (
            np.sqrt(sign_variance[:, None] + rounding_variance) / self.factor[:, None]
        )
