"""Group near-duplicate documents by the SimHash of their word shingles.

The search is exact. Fingerprints are deduplicated first. If the bits are split into blocks, two fingerprints within
Hamming distance ``radius`` differ in at most ``radius`` blocks, so fingerprints are bucketed on every combination of
all but ``radius`` blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", WWW 2007). Buckets are split into
shards of bounded size, and each shard is indexed as a BK-tree. Each tree is first queried locally with its own
fingerprints.

In a multi-shard bucket, this pass already connects most fingerprints into one component, which needs no more internal
edges. Only the remaining fingerprints probe all of the bucket's trees, using a broadcast join, or a sort-merge join if
the trees are too large to broadcast.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
)
from xxhash import xxh64_intdigest

from sluicework.llm import bk_trees
from sluicework.llm.batches import (
    as_bytes,
    make_chunked_udf,
    map_chunks,
    to_list_array,
    offsets_to_parent_indices,
    passages,
    unnest,
    text_or_empty,
)
from sluicework.llm.documents import document_key
from sluicework.llm.linking import (
    assign_shards,
    assign_component_ids,
    find_local_components,
)
from sluicework.operators.components import connected_components
from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize, make_unique_name

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
SHARD_SIZE = 512
MAX_BROADCAST_TREE_NODES = 1 << 20

_BUCKET_KEY = ["table", "bits"]
_LINK_SCHEMA = "node bigint, other bigint"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's bigint fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> np.ndarray:
        bit_counts, shingle_count = 0, 0
        for shingles in _iter_shingle_batches(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            shingle_count += len(hashes)
        return np.packbits(bit_counts > shingle_count // 2)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [compute_fingerprint(text) for text in as_bytes(texts)]
            ).view(np.int64)
        )

    return make_chunked_udf(compute_fingerprints, "bigint")(text_or_empty(text))


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in one or more batches, carrying trailing words across passage boundaries."""
    words = []
    for passage in passages(text):
        next_words = passage.lower().split()
        if next_words and len(words) >= size:
            yield _iter_word_ngrams(words, size)
            words = words[len(words) - size + 1 :]
        words += next_words
    yield _iter_word_ngrams(words, min(size, len(words)))


def _iter_word_ngrams(words: list[bytes], size: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[start:] for start in range(size))))


def group_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row. See :func:`group_fingerprints`."""
    fingerprints = documents.select(
        doc_id, simhash(text, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), doc_id, radius)


def group_fingerprints(
    rows: DataFrame,
    doc_id: str = "doc_id",
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component.

    Rows are connected if their ``fingerprint`` values are within Hamming distance ``radius``; sharing an id does not
    connect them. Duplicate rows are preserved. Rows with a null id are connected like any other, but ``component_id``
    is null only if every id in the component is null.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits")
    nodes = rows.groupBy(col("fingerprint").alias("node")).agg(
        F.min(doc_id).alias("first_id")
    )
    nodes = materialize(nodes, "distinct")
    components = assign_component_ids(
        nodes, _links(nodes, radius, shard_size)
    ).withColumnRenamed("node", "fingerprint")
    return join_lookup(
        rows.select(doc_id, "fingerprint"), components, "fingerprint", "left"
    ).select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, with all its columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = make_unique_name("document")
    keyed_docs = documents.withColumn(key_col, document_key(doc_id, text))
    groups = group_near_duplicates(keyed_docs, key_col, text, shingle_words, radius)
    key_counts = groups.groupBy(
        key_col, (col(key_col) == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)), "surplus"
    )
    deduplicated = keyed_docs.join(duplicate_keys, key_col, "left_anti")
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(tied_keys, key_col, "left_semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def bucket_masks(count: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    More blocks produce more and wider masks. Uses the fewest blocks for which the expected bucket size for ``count``
    random fingerprints fits in one shard, with mask width capped at half the bits. The choice does not affect results.
    """
    num_blocks = radius + 1
    while (
        num_blocks < 2 * radius
        and count >> (64 * (num_blocks - radius) // num_blocks) > shard_size
    ):
        num_blocks += 1
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return (
        np.array(
            list(map(sum, combinations(block_masks, num_blocks - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _links(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    masks = lit(bucket_masks(nodes.count(), radius, shard_size)).cast("array<bigint>")
    node_masks = nodes.dropna(subset="node").select(
        "node", posexplode(masks).alias("table", "mask")
    )
    bucketed_nodes = node_masks.select(
        "node", "table", col("node").bitwiseAND(col("mask")).alias("bits")
    )
    shards = _group_by_shard(bucketed_nodes, shard_size).filter(
        "size(nodes) > 1 OR shards > 1"
    )
    trees = materialize(
        shards.withColumn(
            "parents", make_chunked_udf(_build_shard_trees, "array<int>")("nodes")
        ),
        "trees",
    )

    def find_links(trees_with_probes: DataFrame) -> DataFrame:
        # Materialize because the links chosen for a component depend on row order and could change on a task retry.
        matches = map_chunks(
            trees_with_probes.select("nodes", "parents", "probes"),
            partial(_search_trees, radius),
            _LINK_SCHEMA,
        )
        return materialize(matches, "links")

    local_links = find_links(trees.withColumn("probes", col("nodes")))
    multi_shard_trees = trees.filter("shards > 1")
    if not (
        tree_node_count := multi_shard_trees.agg(F.sum(F.size("nodes"))).first()[0]
    ):
        return local_links
    components = materialize(
        connected_components(local_links, "node", "other"), "groups"
    )
    probe_shards = _group_by_shard(
        _find_nodes_outside_largest_component(multi_shard_trees, components), shard_size
    )
    return find_links(
        _join_trees_with_probes(
            multi_shard_trees, probe_shards, tree_node_count <= MAX_BROADCAST_TREE_NODES
        )
    ).union(components)


def _group_by_shard(bucketed_nodes: DataFrame, shard_size: int) -> DataFrame:
    shards = assign_shards(bucketed_nodes, _BUCKET_KEY, "node", shard_size)
    return shards.groupBy(*shards.drop("node").columns).agg(
        collect_list("node").alias("nodes")
    )


def _find_nodes_outside_largest_component(
    trees: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the fingerprints outside each bucket's current largest component.

    Any link between two components has at least one such endpoint.
    """
    members = trees.select(
        *_BUCKET_KEY, col("shards").alias("trees"), explode("nodes").alias("node")
    )
    members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = materialize(members, "members")
    component_sizes = members.groupBy(*_BUCKET_KEY, "component").count()
    largest = component_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("count", "component")).alias("largest")
    )
    remaining_nodes = join_lookup(members, largest, _BUCKET_KEY).filter(
        "component != largest.component"
    )
    return materialize(
        remaining_nodes.select(*_BUCKET_KEY, "trees", "node"), "outsiders"
    )


def _join_trees_with_probes(
    trees: DataFrame, probe_shards: DataFrame, broadcast_trees: bool
) -> DataFrame:
    """Pair each tree with every probe shard in its bucket (as ``probes``), distributing pairs evenly across tasks."""
    pair_key = [*_BUCKET_KEY, "shard", "visitor"]
    tree_shard = explode(sequence(lit(0), col("trees") - 1))
    probes = probe_shards.withColumnsRenamed({"shard": "visitor", "nodes": "probes"})
    replicated_probes = probes.select(
        *_BUCKET_KEY, "visitor", "probes", tree_shard.alias("shard")
    )
    if broadcast_trees:
        return replicated_probes.repartition(*pair_key).join(
            broadcast(trees), [*_BUCKET_KEY, "shard"]
        )
    replicated_trees = join_lookup(
        trees,
        probe_shards.groupBy(*_BUCKET_KEY).agg(F.max("shard").alias("last_visitor")),
        _BUCKET_KEY,
    )
    replicated_trees = replicated_trees.withColumn(
        "visitor", explode(sequence(lit(0), "last_visitor"))
    )
    return replicated_probes.join(replicated_trees.hint("merge"), pair_key)


def _build_shard_trees(shards: pa.ListArray) -> pa.ListArray:
    fingerprints, offsets = unnest(shards)
    return to_list_array(bk_trees.build_trees(fingerprints, offsets), offsets)


def _search_trees(radius: int, chunk: pa.RecordBatch) -> dict:
    """Search a chunk's trees and return a spanning forest of the matches, with at most one link per fingerprint."""
    (nodes, offsets), (parents, _), (probes, probe_offsets) = map(unnest, chunk.columns)
    distinct, inverse = np.unique(np.append(nodes, probes), return_inverse=True)
    roots = np.arange(len(distinct))
    matches = bk_trees.search(
        nodes,
        parents,
        offsets,
        probes,
        offsets_to_parent_indices(probe_offsets),
        radius,
    )
    for probe_idx, node_idx in _coalesce_pair_batches(matches, len(distinct)):
        roots = find_local_components(
            len(distinct),
            roots[inverse[len(nodes) + probe_idx]],
            roots[inverse[node_idx]],
        )[roots]
    non_root_idx = np.flatnonzero(roots != np.arange(len(distinct)))
    return {"node": distinct[non_root_idx], "other": distinct[roots[non_root_idx]]}


def _coalesce_pair_batches(
    batches: Iterator[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[np.ndarray]:
    """Concatenate small batches until they contain at least ``size`` pairs. The last batch may be smaller."""
    buffer = [np.empty((2, 0), np.int64)]
    pair_count = 0
    for batch in batches:
        buffer.append(batch)
        pair_count += len(batch[0])
        if pair_count >= size:
            yield np.hstack(buffer)
            buffer, pair_count = buffer[:1], 0
    yield np.hstack(buffer)
