"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sluicework.operators.frames import create_small_dataframe
from sluicework.sources.tables import get_table_path
from tests.support import assert_rows_equal

LONG_TEXT = " ".join(f"word{n % 997} é{n % 13}," for n in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "\n\n\n",
    "x",
    "Hello,  WORLD!\r\n   indented\tand trailing   ",
    "it's they'RE we've I'm he'll she'd don't 'tis ''s !'s 'r 'l '",
    "<|endoftext|>between<|startoftext|><|endoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41>",
    "12345 ½ ٣ Ⅻ 3.14 a1b2",
    "ΟΔΟΣ ΣΑΣ İstanbul ẞ ǅ e\u0301 \u0301alone Å \u1100\u1161\u11a8",
    "no\u00a0break\u2028line\u3000wide\u0085next\x1cfile\u200bzero\ufeff\x00nul",
    "日本語のテキスト、中文。한국어 😀👩\u200d👩\u200d👧 \U000e0001\U0010ffff",
    "mark▁inside ▁▁ two ▁",
    "a" * 3000 + " " + "ab" * 700 + " " + "!?" * 90 + " " * 70 + "end",
    LONG_TEXT,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id key node score rank lines window first last document host path rule verdict depth length piece start offset "
    "sequence_id fingerprint component_id language removed_spans n_tokens variant count digest vector table kept"
).split()


def documents(spark, texts, first_id: int = 0) -> DataFrame:
    return rows(spark, enumerate(texts, first_id))


def rows(spark, records) -> DataFrame:
    return create_small_dataframe(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_text(
    seed, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate reproducible text of random words built from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def brute_force_component_ids(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, using brute force."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(result: DataFrame, data_dir: str, table: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(get_table_path(data_dir, table)))
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
