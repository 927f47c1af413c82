"""Group near-duplicate embeddings by cosine similarity, using locality-sensitive hashing (LSH).

1. Exact duplicates collapse to one vector, stored with its :mod:`binary code <sluicework.llm.binary_codes>`.
2. Each LSH table buckets the codes by a few additional sign bits of the rotated vector. Larger inputs use more bits
   and more tables, which keeps buckets small and the probability of missing a link below the same bound. An oversized
   bucket is split into shards, and each pair of shards forms a tile.
3. Within a tile, a pair is a candidate if the upper confidence bound of its estimated cosine similarity reaches the
   threshold. A pair is counted only in the first table where it collides.
4. Full vectors are fetched only for candidates, whose similarities are then computed exactly. A tile emits each
   vector's link count and a single link into its component, so pairs are never materialized as rows.

A large cluster of near duplicates would still need a quadratic number of tiles. Link counts within a
:mod:`clique <sluicework.llm.cliques>` are therefore derived from its size, and its shards are compared only with
vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluicework.llm import binary_codes
from sluicework.llm.batches import (
    make_chunked_udf,
    map_chunks,
    to_list_array,
    lengths_to_offsets,
    unnest,
)
from sluicework.llm.binary_codes import CODE_TYPE, Codes
from sluicework.llm.cliques import (
    NO_CLIQUE,
    normalize_vectors,
    find_cliques,
    rescale_vectors,
)
from sluicework.llm.linking import assign_component_ids, find_local_components
from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize

THRESHOLD = 0.98
MISS_PROBABILITY = 1e-4
CONFIDENCE_DEVIATIONS = 4.0
SHARD_SIZE = 1024

_TARGET_BUCKET_SIZE = 256
_MIN_KEY_BITS, _MAX_KEY_BITS = 4, 30
_BUCKET_KEY = ["label", "dimensions", "table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "first_shard", "second_shard"]


def group_similar_vectors(
    vectors_df: DataFrame,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    label: str | None = "label",
    threshold: float = THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
    shard_size: int = SHARD_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Two rows are linked if they have the same label and dimension, and a double-precision cosine similarity of at least
    ``threshold``. Pairs below the threshold are never linked. A pair exactly at it is missed with probability
    ``miss_probability``, and more similar pairs far less often. Without a ``label`` column, all rows are compared.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Duplicate rows are preserved and linked to each other. Sharing an id does not link rows, and a component's id is
    null only if all of its ids are null.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "The threshold and the chance of a miss must lie between 0 and 1"
        )
    group_key = col(label) if label else lit(0)
    rows_df = vectors_df.select(
        col(id_col).alias("id"),
        group_key.alias("label"),
        col(embedding_col).alias("vector"),
    )
    digest = struct(
        xxhash64("label", "vector").alias("high"),
        xxhash64("vector", "label", lit(1)).alias("low"),
    )
    rows_df = rows_df.withColumn(
        "digest",
        when(col("label").isNotNull() & _is_finite_nonzero(col("vector")), digest),
    )
    valid_df = rows_df.dropna(subset="digest")

    max_group_size = (
        rows_df.dropna(subset="label")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    search = _Search.sized_for(max_group_size, threshold, miss_probability, seed)
    distinct_df = valid_df.groupBy("digest", "label").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    encoded = make_chunked_udf(
        search.encode, f"struct<code: {CODE_TYPE}, keys: array<int>>"
    )("vector")
    nodes_df = (
        distinct_df.withColumn("encoded", encoded)
        .select("*", "encoded.*")
        .drop("encoded")
    )
    nodes_df = materialize(
        nodes_df.withColumn("node", monotonically_increasing_id()), "codes"
    )

    cliques_df = find_cliques(
        nodes_df,
        xxhash64("label", size("vector"), col("keys")[0]),
        threshold,
        shard_size,
    )
    payload_df = nodes_df.select("node", "code", "keys", "vector", "copies")
    tiles_df = _group_by_tile(
        _find_candidate_nodes(nodes_df, cliques_df, search, shard_size).join(
            payload_df, "node"
        ),
        "vector",
        "copies",
    )
    links_df = map_chunks(
        tiles_df.select("members"),
        search.confirm,
        "node bigint, other bigint, links bigint",
    )
    links_df = materialize(links_df.union(_summarize_clique_links(cliques_df)), "links")

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = assign_component_ids(
        nodes_df.select("node", "digest", "copies", "first_id"), links_df
    ).join(link_counts_df, "node", "left")
    component_id = when(col("node").isNull(), col("id")).otherwise(col("component_id"))
    return join_lookup(
        rows_df.select("id", "digest"), components_df, "digest", "left"
    ).select(
        col("id").alias(id_col),
        (nvl("links", lit(0)) + nvl("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists(vector, isnull)
    )
    return is_finite & ((min_value != 0) | (max_value != 0))


def _summarize_clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of the same label and clique, and its link count in that group."""
    totals_df = cliques_df.groupBy("label", "clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    members_df = join_lookup(cliques_df, totals_df, ["label", "clique"])
    return members_df.select(
        "node", "other", (col("rows") - col("copies")).alias("links")
    )


def _find_candidate_nodes(
    nodes_df: DataFrame, cliques_df: DataFrame, search: "_Search", shard_size: int
) -> DataFrame:
    """Return each ``node`` in a candidate pair, with its tile and ``shard``. Shuffles codes, not full vectors."""
    codes_df = nodes_df.select(
        "node", "code", "keys", "label", size("vector").alias("dimensions")
    )
    codes_df = codes_df.join(
        cliques_df.select("node", "clique"), "node", "left"
    ).fillna({"clique": NO_CLIQUE})
    entries_df = replicate_to_tiles(
        codes_df.select("*", posexplode("keys").alias("table", "key")),
        _BUCKET_KEY,
        shard_size,
    )
    candidates = make_chunked_udf(
        search.screen, "array<struct<node: bigint, shard: int, clique: int>>"
    )("members")
    return _group_by_tile(entries_df).select(*_TILE_KEY, inline(candidates))


def replicate_to_tiles(
    entries_df: DataFrame, bucket_cols: list[str], shard_size: int
) -> DataFrame:
    """Assign each ``node`` a ``shard`` and replicate it to each (``first_shard``, ``second_shard``) tile of that shard.

    Any two nodes in a bucket share a tile, unless the bucket is oversized and both belong to its largest ``clique``.
    That clique gets dedicated shards, numbered after the mixed shards.
    """
    largest_clique = F.max(
        when(col("clique") != NO_CLIQUE, struct("count", "clique"))
    ).alias("largest")
    sizes_df = (
        entries_df.groupBy(*bucket_cols, "clique")
        .count()
        .groupBy(*bucket_cols)
        .agg(F.sum("count").alias("size"), largest_clique)
    )
    largest_clique_size = zeroifnull("largest.count")
    oversized_df = sizes_df.filter(col("size") > shard_size).select(
        *bucket_cols,
        col("largest.clique").alias("largest"),
        ceil(largest_clique_size / shard_size).cast("int").alias("pure"),
        ceil((col("size") - largest_clique_size) / shard_size)
        .cast("int")
        .alias("mixed"),
    )
    joined_df = entries_df.join(
        materialize(oversized_df, "crowded"), bucket_cols, "left"
    ).fillna({"pure": 0, "mixed": 1})
    in_largest_clique = col("clique") == col("largest")
    num_mixed = col("mixed")
    node_hash = xxhash64("node")
    shard = (
        when(in_largest_clique, num_mixed + pmod(node_hash, "pure"))
        .otherwise(pmod(node_hash, num_mixed))
        .cast("int")
    )
    num_partners = when(in_largest_clique, num_mixed).otherwise(num_mixed + col("pure"))
    partner_shard = explode(when(num_partners > 0, sequence(lit(0), num_partners - 1)))
    replicated_df = joined_df.select(
        *entries_df.columns, shard.alias("shard"), partner_shard.alias("partner")
    )
    tile_cols = {
        "first_shard": least("shard", "partner"),
        "second_shard": greatest("shard", "partner"),
    }
    return replicated_df.withColumns(tile_cols).drop("partner")


def _group_by_tile(entries_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate to one row per tile, collecting the ``members`` of its one or two shards."""
    is_cross_shard = col("first_shard") != col("second_shard")
    member = struct(
        "node",
        "shard",
        "clique",
        "table",
        is_cross_shard.alias("across"),
        "code",
        "keys",
        *extra_cols,
    )
    return entries_df.groupBy(*_TILE_KEY).agg(collect_list(member).alias("members"))


@dataclass(frozen=True)
class _Search:
    """LSH parameters and the search steps that run on executors."""

    threshold: float
    key_bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, max_group_size: int, threshold: float, miss_probability: float, seed: int
    ) -> "_Search":
        key_bits = min(
            max(
                math.ceil(math.log2(max_group_size / _TARGET_BUCKET_SIZE)),
                _MIN_KEY_BITS,
            ),
            _MAX_KEY_BITS,
        )
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** key_bits
        return cls(
            threshold,
            key_bits,
            (
                math.ceil(math.log(miss_probability, table_miss_rate))
                if table_miss_rate
                else 1
            ),
            seed,
        )

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        """Compute each vector's binary code and its bucket key in every LSH table."""
        dims = vectors.value_lengths().to_numpy()
        encoded_by_dim = [
            self._encode_alike(vectors.filter(dims == dim)) for dim in np.unique(dims)
        ]
        return pa.concat_arrays(encoded_by_dim).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    def _encode_alike(self, vectors: pa.ListArray) -> pa.StructArray:
        unit_vectors = normalize_vectors(vectors)
        rng = np.random.default_rng(self.seed)
        codes = binary_codes.encode(unit_vectors, rng)
        signs = np.empty((len(unit_vectors), 0), bool)
        while signs.shape[1] < self.tables * self.key_bits:
            signs = np.hstack([signs, binary_codes.rotate(unit_vectors, rng) > 0])
        keys = signs[:, : self.tables * self.key_bits].reshape(-1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )
        keys = to_list_array(
            keys.astype(np.int32), np.arange(len(unit_vectors) + 1) * self.tables
        )
        return pa.StructArray.from_arrays([codes, keys], ["code", "keys"])

    def screen(self, tiles: pa.ListArray) -> pa.ListArray:
        """Filter each tile to the members that belong to a candidate pair."""
        candidates = [
            np.unique(np.concatenate(self._pairs_in_doubt(tile.values)))
            for tile in tiles
        ]
        starts = lengths_to_offsets(tiles.value_lengths().to_numpy())
        members = tiles.flatten().take(
            np.concatenate(
                [start + indices for start, indices in zip(starts, candidates)]
            )
        )
        field_names = ["node", "shard", "clique"]
        members = pa.StructArray.from_arrays(
            list(map(members.field, field_names)), field_names
        )
        return to_list_array(members, lengths_to_offsets(list(map(len, candidates))))

    def _pairs_in_doubt(self, members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        is_cross_shard = members.field("across")[0].as_py()
        shards = members.field("shard").to_numpy()
        rows = np.flatnonzero(shards == shards[0])
        columns = np.flatnonzero(shards != shards[0]) if is_cross_shard else rows
        if len(members) < 2 or not len(columns):
            return rows[:0], rows[:0]

        left_codes, right_codes = (
            Codes.unpack(members.field("code").take(side)) for side in (rows, columns)
        )
        is_candidate = self._may_link(left_codes, right_codes)
        is_candidate = (
            is_candidate | self._may_link(right_codes, left_codes).T
            if is_cross_shard
            else np.triu(is_candidate | is_candidate.T, 1)
        )
        cliques = members.field("clique").to_numpy()
        is_candidate &= (cliques[rows, None] != cliques[columns]) | (
            cliques[columns] == NO_CLIQUE
        )
        left, right = (
            side[indices]
            for side, indices in zip(
                (rows, columns), np.nonzero(is_candidate), strict=True
            )
        )
        keys = unnest(members.field("keys"))[0].reshape(len(members), -1)
        for earlier_keys in keys.T[: members.field("table")[0].as_py()]:
            is_new = earlier_keys[left] != earlier_keys[right]
            left, right = left[is_new], right[is_new]
        return left, right

    def _may_link(self, left_codes: Codes, right_codes: Codes) -> np.ndarray:
        margin = CONFIDENCE_DEVIATIONS * left_codes.deviations(
            right_codes, self.threshold
        )
        return left_codes.estimates(right_codes) + margin >= self.threshold

    def confirm(self, tiles: pa.RecordBatch) -> dict:
        """Verify candidates, returning per tile each linked node, its component's smallest node and its link count."""
        results = np.hstack(
            [np.empty((3, 0), np.int64), *self._links(tiles["members"])]
        )
        return dict(zip(("node", "other", "links"), results, strict=True))

    def _links(self, tiles: pa.ListArray) -> Iterator[np.ndarray]:
        for tile in tiles:
            members = tile.values.sort(by="node")
            left, right = self._pairs_in_doubt(members)
            vectors = rescale_vectors(members.field("vector"))
            dot_products = vectors @ vectors.T
            sq_norms = dot_products.diagonal()
            is_linked = (
                dot_products[left, right] / np.sqrt(sq_norms[left] * sq_norms[right])
                >= self.threshold
            )
            left, right = left[is_linked], right[is_linked]

            nodes, copies = (
                members.field(name).to_numpy() for name in ("node", "copies")
            )
            link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
                right, copies[left], len(nodes)
            )
            roots = nodes[find_local_components(len(nodes), left, right)]
            yield np.stack([nodes, roots, link_counts.astype(np.int64)])[
                :, link_counts > 0
            ]
