import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sluicework.llm.fingerprints import (
    DEFAULT_NUM_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_column


def run_compare_versions(spark, histories) -> list:
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, [(texts,) for texts in histories], "texts array<string>"
        )
    )
    return collect_column(
        df.withColumn("versions", compare_versions("texts")), "versions"
    )


def expected_version_diff(old: str | None, new: str | None) -> tuple:
    digests = (
        np.array(paragraph_digests((text or "").encode()), np.uint64)
        for text in (old, new)
    )
    old, new = (set(unsigned.view(np.int64)) for unsigned in digests)
    return (
        sorted(old - new),
        sorted(new - old),
        pytest.approx(len(old & new) / len(old | new) if old | new else 1),
    )


def numbered(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_peeling_recovers_exact_set_differences(spark):
    rng = random.Random(10)
    histories = [
        [numbered(rng.choices(range(size), k=size)) for _ in range(3)]
        for size in range(120)
    ]
    histories += [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], EDGE_CASE_TEXTS]
    for texts, versions in zip(
        histories, run_compare_versions(spark, histories), strict=True
    ):
        actual = [
            (version["removed"], version["added"], version["likeness"])
            for version in versions
        ]
        assert actual == [expected_version_diff(texts[0], text) for text in texts]


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    [(unchanged, edited, rewritten)] = run_compare_versions(
        spark, [[numbered(range(start, start + 30_000)) for start in (0, 1, 20_000)]]
    )
    assert (unchanged["cells"], edited["cells"], len(edited["added"])) == (
        DEFAULT_NUM_CELLS,
        DEFAULT_NUM_CELLS,
        1,
    )
    assert rewritten["cells"] > 40_000 and rewritten["likeness"] == pytest.approx(0.2)


def test_comparison_counts_duplicates_but_ignores_order_and_blank_lines(spark):
    [versions] = run_compare_versions(spark, [["a\nb\na", " b\r\n\na\na\n", "a\nb"]])
    assert [version["likeness"] for version in versions] == pytest.approx([1, 1, 2 / 3])
    assert (
        versions[0]["fingerprint"]
        == versions[1]["fingerprint"]
        != versions[2]["fingerprint"]
    )


def test_null_and_empty_histories_have_no_versions(spark):
    assert run_compare_versions(spark, [None, []]) == [[], []]
    assert run_compare_versions(spark, []) == []


def test_fingerprint_depends_only_on_text(spark):
    fingerprints = collect_column(
        documents(spark, EDGE_CASE_TEXTS).withColumn("own", fingerprint("text")), "own"
    )
    assert fingerprints == [
        version["fingerprint"]
        for version in run_compare_versions(spark, [EDGE_CASE_TEXTS])[0]
    ]
    assert fingerprints[0] == fingerprints[1] == bytes(16 * DEFAULT_NUM_CELLS)


def test_compare_fingerprints_returns_similarity_or_null_if_undecodable(spark):
    original = numbered(range(500))
    minor_edit = numbered(range(2, 501))
    major_edit = numbered(range(40, 540))
    pairs = create_small_dataframe(
        spark,
        [(original, minor_edit), (original, major_edit)],
        "old string, new string",
    )

    def compute_similarities(old_cells, new_cells):
        new_fingerprint = (
            fingerprint("new", new_cells) if new_cells else lit(None).cast("binary")
        )
        fingerprints_df = pairs.select(
            fingerprint("old", old_cells).alias("old"), new_fingerprint.alias("new")
        )
        return collect_column(
            fingerprints_df.select(
                compare_fingerprints("old", "new").likeness.alias("likeness")
            ),
            "likeness",
        )

    assert compute_similarities(24, 24) == [pytest.approx(498 / 501), None]
    assert compute_similarities(300, 300) == pytest.approx([498 / 501, 460 / 540])
    assert (
        compute_similarities(24, 300) == compute_similarities(24, None) == [None, None]
    )
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("old", 10)
