"""Kernels for the two character-level steps of line deduplication: MinHash signatures and exact similarity.

The Spark SQL implementation needs no Python on the executors. The NumPy implementation runs on Arrow batches and
uses far less CPU time. Both process every shingle and use the same LSH banding.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.llm.batches import (
    to_code_points,
    mixed,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
    chunk_texts,
)
from countylens.llm.words import ODD_MULTIPLIER, distinct
from countylens.session import overridden

_SIGN_BIT = -(1 << 31)
# Expressions capture the ANSI mode when they are built. With it disabled, multiplication wraps with no overflow check.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
# Process several shingles per aggregated row to amortize the lookup of the line's aggregation buffer.
_SHINGLES_PER_ROW = 32
# Sized so that a chunk's hashes fit in the CPU cache.
_CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters for line deduplication.

    Lines are near-duplicates if their character shingles, of length ``shingle``, have a Jaccard similarity of at
    least ``threshold``. Large buckets are compared in tiles of about ``tile`` by ``tile`` lines.
    """

    shingle: int = 8
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4
    tile: int = 512
    seed: int = 0

    @property
    def recall(self) -> float:
        """The probability that a pair at the threshold shares at least one band (0.995 by default)."""
        return 1 - (1 - self.threshold**self.rows) ** self.bands

    @property
    def multipliers(self) -> list[int]:
        """One multiplier per MinHash permutation. Each shingle is hashed once, then multiplied modulo 2 ** 32.

        Multipliers are odd so that each is a permutation of the hashes, and random so that the permutations are
        uncorrelated even for small shingle sets.
        """
        rng = random.Random(self.seed)
        return [rng.getrandbits(32) | 1 for _ in range(self.bands * self.rows)]

    def shingles(self, line_col: str) -> Column:
        """Return a line's shingles as 64-bit hashes, including duplicates."""
        shingle_bytes = 4 * self.shingle

        def hash_shingles(encoded: Column) -> Column:
            positions = F.sequence(
                F.lit(1),
                F.greatest(F.length(encoded) - (shingle_bytes - 1), F.lit(1)),
                F.lit(4),
            )
            return F.transform(
                positions,
                lambda pos: F.xxhash64(F.substring(encoded, pos, shingle_bytes)),
            )

        # Pass the bytes as a lambda argument: a binary column would be copied out of its row for every shingle.
        return F.transform(F.array(_encode_fixed_width(line_col)), hash_shingles)[0]


def _normalize_line(line_col: str) -> Column:
    return F.lower(F.make_valid_utf8(line_col))


def _encode_fixed_width(line_col: str) -> Column:
    """Encode the normalized line as UTF-32 (four bytes per character) so shingles can be sliced in constant time."""
    return F.coalesce(F.encode(_normalize_line(line_col), "UTF-32"), F.lit(b""))


@dataclass(frozen=True)
class SqlKernels:
    """Spark SQL signature and similarity kernels. Shingles are compared by 64-bit hash."""

    banding: LshConfig

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Return ``node``, ``copies`` and ``buckets`` (one hash per signature band) for each ``line``.

        A permuted hash is a 31-bit hash times a multiplier, modulo 2 ** 32. Setting the sign bit in the hash makes
        the INT product equal that value minus 2 ** 31, which preserves ordering and needs only one multiplication.
        """
        shingle_bytes = 4 * self.banding.shingle
        num_bands = self.banding.bands
        shingle_hash = f"int(xxhash64(substring(chars, least(place + {{}}, final), {shingle_bytes})) | {_SIGN_BIT})".format
        hashes = {
            f"hash_{offset}": F.expr(shingle_hash(4 * offset))
            for offset in range(_SHINGLES_PER_ROW)
        }
        multipliers = np.array(self.banding.multipliers, np.uint32).view(np.int32)
        # Function-call syntax makes `*` use the config of the DataFrame's session, whichever thread parses it.
        permutations = [
            [f"`*`({name}, {multiplier})" for name in hashes]
            for multiplier in multipliers
        ]
        signature = [
            f"bigint(min(least({', '.join(permuted_hashes)}))) - {_SIGN_BIT}"
            for permuted_hashes in permutations
        ]
        band_hashes = [
            f"xxhash64({band}, {', '.join(signature[band::num_bands])})"
            for band in range(num_bands)
        ]
        with overridden(lines.sparkSession, _ANSI_DISABLED_CONF):
            return (
                lines.select(
                    "node", "copies", _encode_fixed_width("line").alias("chars")
                )
                .selectExpr(
                    "*", f"greatest(length(chars) - {shingle_bytes - 1}, 1) AS final"
                )
                .selectExpr(
                    "*",
                    f"explode(sequence(1, final, {4 * _SHINGLES_PER_ROW})) AS place",
                )
                .withColumns(hashes)
                .groupBy("node")
                .agg(
                    F.expr("max(copies) AS copies"),
                    F.expr(f"array({', '.join(band_hashes)}) AS buckets"),
                )
            )

    def with_similarity(self, pairs: DataFrame) -> DataFrame:
        """Add the Jaccard ``similarity`` of ``line_a`` and ``line_b``."""
        shingled_pairs = pairs.withColumns(
            {f"set_{side}": self.banding.shingles(f"line_{side}") for side in "ab"}
        )
        intersection = F.array_intersect("set_a", "set_b")
        union = F.array_union("set_a", "set_b")
        return shingled_pairs.withColumn(
            "similarity", F.size(intersection) / F.size(union)
        )


@dataclass(frozen=True)
class ArrowKernels:
    """NumPy signature and similarity kernels. Shingles are compared by hashes of at least 47 bits."""

    banding: LshConfig

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """See ``SqlKernels.band_keys``."""
        multipliers = np.array(self.banding.multipliers, np.uint32)
        num_bands = self.banding.bands

        @F.arrow_udf("array<bigint>")
        def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                signatures = np.empty((len(multipliers), len(texts)), np.uint64)
                for chunk in chunk_texts(texts, _CHARS_PER_CHUNK):
                    hashes, offsets = self._hashes(texts[chunk])
                    hashes = (hashes >> 33).astype(np.uint32)
                    for min_hashes, multiplier in zip(signatures, multipliers):
                        min_hashes[chunk] = np.minimum.reduceat(
                            hashes * multiplier, offsets[:-1]
                        )
                keys = np.arange(num_bands, dtype=np.uint64)[:, None]
                for band_row in signatures.reshape(-1, num_bands, len(texts)):
                    keys = mixed(keys * ODD_MULTIPLIER + band_row)
                list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
                yield pa.ListArray.from_arrays(
                    list_offsets, keys.T.ravel().view(np.int64)
                )

        return lines.select(
            "node", "copies", compute_buckets(_normalize_line("line")).alias("buckets")
        )

    def with_similarity(self, pairs: DataFrame) -> DataFrame:
        """See ``SqlKernels.with_similarity``."""

        def build_shingle_keys(texts: pa.Array) -> np.ndarray:
            hashes, offsets = self._hashes(texts)
            return distinct(
                offsets_to_segment_ids(offsets) << 47 | (hashes >> 17).view(np.int64)
            )

        @F.arrow_udf("double")
        def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            similarities = np.empty(len(left))
            for chunk in chunk_by_size(
                pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy(),
                _CHARS_PER_CHUNK,
            ):
                shingle_keys = np.concatenate(
                    [build_shingle_keys(left[chunk]), build_shingle_keys(right[chunk])]
                )
                total_sizes = np.bincount(shingle_keys >> 47)
                union_sizes = np.bincount(distinct(shingle_keys) >> 47)
                similarities[chunk] = (total_sizes - union_sizes) / union_sizes
            return pa.array(similarities)

        return pairs.withColumn(
            "similarity",
            compute_similarity(_normalize_line("line_a"), _normalize_line("line_b")),
        )

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes and the offsets that delimit each line."""
        shingle_size = self.banding.shingle
        code_points, offsets = to_code_points(pc.utf8_rpad(texts, shingle_size, "\n"))
        code_points, hashes = code_points.astype(np.uint64), np.zeros(
            len(code_points) - shingle_size + 1, np.uint64
        )
        for i in range(shingle_size):
            hashes += code_points[i : i + len(hashes)]
            hashes *= ODD_MULTIPLIER
        cross_line_indices = offsets[1:-1, None] - np.arange(1, shingle_size)
        return mixed(np.delete(hashes, cross_line_indices.ravel())), lengths_to_offsets(
            np.diff(offsets) - shingle_size + 1
        )
