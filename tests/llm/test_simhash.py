import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sluicework.llm import bk_trees, queries, simhash
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows,
    brute_force_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_groups(fingerprints: dict[int, int], radius: int = 4) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    return brute_force_component_ids(
        fingerprints,
        [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= radius],
    )


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def clustered_fingerprints() -> list[int]:
    """Generate shuffled fingerprints with a dense cluster, a long chain, duplicates and isolated values."""
    rng = random.Random(5)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_bits(chain[-1], 5 if step == 30 else 4))
    cluster = [flip_bits(centre, rng.randint(2, 6)) for _ in range(400)]
    fingerprints = [
        *cluster,
        *chain,
        *[0, 2**64 - 1] * 50,
        *(rng.getrandbits(64) for _ in range(100)),
    ]
    return rng.sample(fingerprints, len(fingerprints))


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast_nodes"),
    [(4, 32, 10**6), (4, 32, 0), (0, 512, 0)],
)
def test_groups_match_brute_force_with_and_without_broadcast(
    spark, many_tasks, monkeypatch, radius, shard_size, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_TREE_NODES", broadcast_nodes)
    fingerprints = dict(enumerate(clustered_fingerprints()))
    df = create_small_dataframe(
        spark,
        [(n, to_signed_int64(fingerprint)) for n, fingerprint in fingerprints.items()],
        "doc_id int, fingerprint bigint",
    )
    groups_df = simhash.group_fingerprints(df, radius=radius, shard_size=shard_size)
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        list(brute_force_groups(fingerprints, radius).items()),
    )


def test_bk_tree_search_returns_exactly_the_nodes_within_radius(monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_PER_STEP", 1000)
    nodes = np.array(clustered_fingerprints(), np.uint64)
    offsets = np.array([0, 1, 300, len(nodes)])
    tree_ids = np.arange(len(nodes)) % 3
    signed_nodes = nodes.view(np.int64)
    match_batches = bk_trees.search(
        signed_nodes,
        bk_trees.build_trees(signed_nodes, offsets),
        offsets,
        signed_nodes,
        tree_ids,
        4,
    )
    near_pairs = zip(
        *np.nonzero(np.bitwise_count(nodes[:, None] ^ nodes) <= 4), strict=True
    )
    expected = [
        (probe, node)
        for probe, node in near_pairs
        if offsets[tree_ids[probe]] <= node < offsets[tree_ids[probe] + 1]
    ]
    assert (
        sorted(pair for batch in match_batches for pair in zip(*batch, strict=True))
        == expected
    )


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_fingerprints_four_bits_apart_share_a_bucket_at_any_corpus_size(count, tables):
    masks = simhash.bucket_masks(count, 4, 512)
    rng = random.Random(6)
    assert len(masks) == tables
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


def test_fingerprints_edge_cases_and_groups_blank_texts(spark):
    pairs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "X"),
        (None, "alone"),
        (0, "another text"),
        (5, "x"),
    ]
    groups_df = simhash.group_near_duplicates(
        with_conflicting_columns(rows(spark, pairs))
    )
    components = [0] * 5 + list(range(5, len(EDGE_CASE_TEXTS))) + [5, None, 0, 5]
    expected = [
        (n, to_signed_int64(reference_simhash(text)), group)
        for (n, text), group in zip(pairs, components, strict=True)
    ]
    assert_rows_equal(groups_df, expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    pairs = [
        (3, text),
        (2, text + " more"),
        (None, text.upper()),
        *[(7, "twice")] * 2,
        *[(None, None)] * 3,
        (2, "own"),
    ]
    corpus_df = with_conflicting_columns(rows(spark, pairs))
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, text + " more"), (7, "twice"), (None, None), (2, "own")],
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_document_groups_match_brute_force(spark, data_dir):
    texts = collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in brute_force_groups(fingerprints).items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)
