"""Allowing or blocking pages by a list of hosts and path prefixes, in built-in functions only.

A URL is looked up under each ending of its host together with each beginning of its path. Nearly all of these
candidates are unlisted, and a Bloom filter discards them where they arise. The possible hits go on to an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    translate,
)

from sluicework.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from sluicework.operators.frames import with_column_evaluated_once
from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize

VERDICTS = ("allow", "block")
MAX_BROADCAST_RULE_BYTES = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_KEY = ["rule_host", "rule_path"]
_RULE_OVERHEAD_BYTES = 64


def canonical_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased. Empty if there is none."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def canonical_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add to every row its canonical ``host`` and ``path``, the ``rule`` that decides it, and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's
    path starts with the rule's; a null path fits all paths. The longest rule wins, then the one with the longer host.
    A rule that is listed with both verdicts blocks. Rules without a host or a known verdict are ignored. A URL that no
    rule fits, such as a null or empty one, has a null rule and the ``default`` verdict. Repeated rows stay repeated.
    """
    rules = materialize(_deduplicate_rules(rules), "rules")
    # A list of n bytes has fewer than the square root of 2n different depths or lengths.
    count, text_bytes, depths, lengths = rules.agg(
        F.count("*"),
        F.sum(octet_length(concat(*_RULE_KEY))),
        collect_set(_host_depth("rule_host")),
        collect_set(length("rule_path")),
    ).first()
    is_small = (
        text_bytes or 0
    ) + count * _RULE_OVERHEAD_BYTES <= MAX_BROADCAST_RULE_BYTES

    located = pages.withColumns(
        {"host": canonical_host(col(url)), "path": canonical_path(col(url))}
    )
    listed = BlockedBloomFilter(rules.select(*_RULE_KEY), count, max_filter_blocks)
    possible = listed.possible_hits(_candidates(located, depths, lengths), _RULE_KEY)
    hits = possible.join(
        broadcast(rules) if is_small else rules.hint("shuffle_hash"), _RULE_KEY
    )

    rule = concat(*_RULE_KEY)
    strongest = F.max(
        struct(length(rule), length("rule_host"), rule.alias("rule"), "verdict")
    ).alias("best")
    decided = (
        hits.groupBy("host", "path")
        .agg(strongest)
        .select("host", "path", "best.rule", "best.verdict")
    )
    judged = join_lookup(
        located.drop("rule", "verdict"),
        materialize(decided, "decided"),
        ["host", "path"],
        "left",
    )
    return judged.withColumn("verdict", coalesce("verdict", lit(default)))


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _host_depth(host: str) -> Column:
    return size(split(host, r"\."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    usable = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    key = _lower_ascii("host").alias("rule_host"), coalesce("path", lit("")).alias(
        "rule_path"
    )
    return usable.groupBy(*key).agg(F.max("verdict").alias("verdict"))


def _candidates(located: DataFrame, depths: list[int], lengths: list[int]) -> DataFrame:
    """The rules that would fit each URL, as far as the list has hosts of that depth and paths of that length."""
    urls = with_column_evaluated_once(
        located.select("host", "path"), "host_depth", _host_depth("host")
    )
    endings = urls.withColumn("depth", explode(lit(depths).cast("array<int>"))).filter(
        "depth <= host_depth"
    )
    rule_host = call_function("substring_index", col("host"), lit("."), -col("depth"))
    endings = endings.select(
        "host",
        "path",
        length("path").alias("path_length"),
        rule_host.alias("rule_host"),
    )
    pairs = endings.withColumn(
        "length", explode(lit(lengths).cast("array<int>"))
    ).filter("length <= path_length")
    return pairs.select(
        "host", "path", "rule_host", left("path", "length").alias("rule_path")
    )
