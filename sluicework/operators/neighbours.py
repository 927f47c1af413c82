"""Exact batch nearest-neighbour search by cosine similarity, without scoring all pairs.

Items are sorted along a Z-order curve and packed into equal-sized leaf cells. Cells, and groups of consecutive
cells, get bounding boxes, forming a packed R-tree stored in ordinary tables with one row per node. A search
traverses those tables in two passes of equi-joins:

1. Each query is scored against its home cell (the leaf at its Z-order position), and for a large limit also against
   the adjacent cells. That gives a score threshold, ``floor``, that enough items are known to reach.
2. It is then scored against the cells whose bounding box could reach the threshold, typically only a few.

The cost therefore grows with queries plus items. No row holds more than ``cell_size`` items or ``fan_out``
boxes, and when many items share a vector a search visits only their first few cells.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    conv,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from sluicework.functions.vectors import (
    cosine,
    cosine_from_differences,
    is_zero,
    normalized,
)
from sluicework.operators.frames import with_column_evaluated_once, union_by_name
from sluicework.operators.numbering import number_rows
from sluicework.operators.ranking import get_top_n, get_top_n_per_group
from sluicework.operators.skew import join_lookup
from sluicework.storage import join_path, materialize, list_published_names

MAX_DIMENSIONS = 4

# The largest per-group limit that Spark applies before a shuffle.
_MAX_EARLY_LIMIT = 1_000
# A result list counts as long if it needs more than this fraction of a cell.
_LONG_LIST_SHARE = 0.25
_BELOW_ANY_COSINE = -2.0
_FLOAT_TOLERANCE = 1e-15
_BITS_PER_WORD = 15


@dataclass(frozen=True)
class NeighbourIndex:
    """A reusable nearest-neighbour index over item vectors. Create it with :meth:`build`."""

    features: Sequence[str]
    cells: DataFrame
    """The leaf level: one row per ``node``, with its items in ``children``."""
    branches: Sequence[DataFrame]
    """The internal levels, root first: one row per ``node``, with its child bounding boxes in ``children``."""

    @classmethod
    def build(
        cls,
        items: DataFrame,
        features: Sequence[str],
        cell_size: int = 64,
        fan_out: int = 32,
    ) -> "NeighbourIndex":
        """Build an index from rows that have a unique ``item`` and finite ``features``."""
        if not 1 <= len(features) <= MAX_DIMENSIONS:
            raise ValueError(
                f"Give 1 to {MAX_DIMENSIONS} features, not {len(features)}"
            )
        with_z_order = normalized(items.select("item", *features), features).withColumn(
            "curve", _z_order_key(features)
        )
        numbered = number_rows(
            with_z_order, ["curve", *features, "item"], "node", start=0
        )
        cells = _build_parent_level(
            _to_bounding_boxes(numbered, features),
            ["item", *features],
            cell_size,
            features,
        )

        boxes = _with_preceding_duplicate_counts(cells, features, cell_size)
        box_count = cells.count()
        branches = []
        while box_count > 1 or not branches:
            branches.insert(
                0, _build_parent_level(boxes, boxes.columns, fan_out, features)
            )
            boxes = branches[0].drop("children")
            box_count = ceil(box_count / fan_out)
        return cls(features, cells, branches)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, from which later jobs can :meth:`load` it."""
        for height, level in enumerate([self.cells, *reversed(self.branches)]):
            level.write.parquet(join_path(folder, f"level_{height:02d}"))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> "NeighbourIndex":
        """Load a saved index from a folder."""
        cells, *branches = (
            spark.read.parquet(join_path(folder, level))
            for level in list_published_names(spark, folder)
        )
        return cls(features, cells, branches[::-1])

    def nearest(
        self,
        queries: DataFrame,
        key_columns: Sequence[str],
        limit: int | str,
        excluded: DataFrame,
    ) -> DataFrame:
        """Return each query's nearest items as ``*key_columns, rank, item, score``, by descending cosine, then item.

        ``queries`` has one row per key, with the features. ``limit`` is a number or a column of ``queries``.
        ``excluded`` lists, by ``key_columns`` and ``item``, the items to omit from each query's results.
        """
        queries = queries.withColumn(
            "wanted", col(limit) if isinstance(limit, str) else lit(limit)
        )
        queries = normalized(
            queries.select(*key_columns, *self.features, "wanted").filter("wanted > 0"),
            self.features,
        )
        queries = materialize(
            self._with_needs(queries, key_columns, excluded), "askers"
        )

        # Run queries that need very many candidates separately, so the others keep a limit that applies before the shuffle.
        category_expr = when(is_zero(map(col, self.features)), "zero").when(
            col("need") <= _MAX_EARLY_LIMIT, "modest"
        )
        category_expr = category_expr.when(
            col("wanted") <= _MAX_EARLY_LIMIT, "choosy"
        ).otherwise("greedy")
        category_limits = queries.groupBy(category_expr).agg(
            F.max("wanted"), F.max("need")
        ).collect() or [("zero", 0, 0)]

        def search_category(
            category: str, max_results: int, max_candidates: int
        ) -> DataFrame:
            category_queries = queries.filter(category_expr == category)
            if category == "zero":
                candidates = self._first_items(category_queries, max_candidates)
            else:
                candidates = self._offers(category_queries, max_results, max_candidates)
            eligible = candidates.join(excluded, [*key_columns, "item"], "left_anti")
            ranked = get_top_n_per_group(
                eligible, key_columns, [desc("score"), "item"], max_results
            )
            return ranked.filter(col("rank") <= col("wanted")).select(
                *key_columns, "rank", "item", "score"
            )

        return union_by_name(search_category(*row) for row in category_limits)

    def _first_items(self, queries: DataFrame, max_candidates: int) -> DataFrame:
        """Return the ``need`` lowest item IDs for each zero-vector query, which scores 0 against every item."""
        first_items = get_top_n(
            self.cells.select(explode("children.item").alias("item")),
            ["item"],
            max_candidates,
        )
        item_count = self.cells.agg(F.sum("size")).first()[0] or 1
        position = explode(sequence(lit(1), least("need", lit(item_count))))
        return (
            queries.withColumn("position", position)
            .join(first_items, "position")
            .withColumn("score", lit(0.0))
        )

    def _offers(
        self, queries: DataFrame, max_results: int, max_candidates: int
    ) -> DataFrame:
        """Return scored candidates for each query, a superset of its nearest non-excluded items."""
        # Deduplicate identical queries into one probe, so a vector shared by many items is not searched repeatedly.
        probe_columns = [*self.features, "need", "need_at_home"]
        probes = queries.select(*probe_columns, "node", "floor").distinct()
        scored = self._candidates(
            self._floors(probes, probe_columns, max_results, max_candidates),
            probe_columns,
        )
        if max_candidates <= _MAX_EARLY_LIMIT:
            ranked = get_top_n_per_group(
                scored, probe_columns, [desc("score"), "item"], max_candidates
            )
            scored = ranked.filter(col("rank") <= col("need")).drop("rank")
        return join_lookup(queries, scored, probe_columns)

    def _with_needs(
        self, queries: DataFrame, key_columns: Sequence[str], excluded: DataFrame
    ) -> DataFrame:
        """Add each query's home ``node`` and the candidate counts required to fill its limit after exclusions.

        The counts are ``need`` across all items and ``need_at_home`` within the home cell. Any box on the path from
        the root with at least ``need`` items gives an initial score threshold, ``floor``.
        """
        exclusion_counts = excluded.groupBy(*key_columns).agg(count("*").alias("need"))
        queries = queries.join(exclusion_counts, list(key_columns), "left").withColumns(
            {
                "need": col("wanted") + zeroifnull("need"),
                "curve": _z_order_key(self.features),
                "floor": lit(_BELOW_ANY_COSINE),
            }
        )
        insertion_point = size(
            F.filter(col("children.curve"), lambda start: start <= col("curve"))
        )
        child_on_path = get("children", greatest(insertion_point - 1, lit(0)))
        box = col("box")
        box_threshold = when(
            box["size"] >= col("need"),
            _score_lower_bound(box, self.features) - _FLOAT_TOLERANCE,
        )
        for level in self.branches:
            queries = with_column_evaluated_once(
                _with_children(queries, level), "box", child_on_path
            )
            queries = queries.withColumns(
                {"node": box["node"], "floor": greatest("floor", box_threshold)}
            )
            queries = queries.drop("children", "box")

        item_cells = self.cells.select("node", explode("children.item").alias("item"))
        exclusions_per_cell = (
            join_lookup(excluded, item_cells, "item")
            .groupBy(*key_columns, "node")
            .count()
        )
        queries = queries.join(exclusions_per_cell, [*key_columns, "node"], "left")
        return queries.withColumn(
            "need_at_home", col("wanted") + zeroifnull("count")
        ).drop("count", "curve")

    def _floors(
        self,
        probes: DataFrame,
        probe_columns: Sequence[str],
        max_results: int,
        max_candidates: int,
    ) -> DataFrame:
        """Tighten each probe's score threshold, ``floor``, using the scores in its home cell.

        A probe with a large limit also tries the ``need``-th best score in the surrounding cells. Its home cell alone has
        too few close items, and a bounding-box threshold would leave a fraction of the whole index to score and sort.
        """
        scores = sort_array(transform("children", self._score), asc=False)
        home_score = try_element_at(scores, col("need_at_home").try_cast("int"))
        home_thresholds = with_column_evaluated_once(
            _with_children(probes, self.cells), "floor", greatest("floor", home_score)
        )
        home_thresholds = home_thresholds.select(*probe_columns, "floor")
        cell_size, last_cell = self.cells.agg(F.max("size"), F.max("node")).first()
        if cell_size is None or max_results <= cell_size * _LONG_LIST_SHARE:
            return home_thresholds

        # The Z-order curve may jump next to the home cell, so each side alone covers twice the required items.
        home_cell = col("node")
        radius = F.ceil(2 * col("need_at_home") / cell_size)
        start_cell = greatest(home_cell - radius, lit(0))
        end_cell = least(home_cell + radius, lit(last_cell))
        is_long_list = col("need_at_home") > cell_size * _LONG_LIST_SHARE
        has_enough_items = col("need") <= (end_cell - start_cell) * cell_size
        nearby_cells = probes.filter(is_long_list & has_enough_items).select(
            *probe_columns, explode(sequence(start_cell, end_cell)).alias("node")
        )

        top_cell_scores = F.slice(scores, 1, least("need", lit(cell_size)).cast("int"))
        nearby_scores = _with_children(nearby_cells, self.cells).select(
            *probe_columns, explode(top_cell_scores).alias("floor")
        )
        nearby_thresholds = get_top_n_per_group(
            nearby_scores, probe_columns, [desc("floor")], max_candidates
        ).filter(col("rank") == col("need"))
        return (
            union_by_name([home_thresholds, nearby_thresholds.drop("rank")])
            .groupBy(*probe_columns)
            .agg(F.max("floor").alias("floor"))
        )

    def _candidates(self, probes: DataFrame, probe_columns: Sequence[str]) -> DataFrame:
        """Return scored items that reach each probe's ``floor``, a superset of its queries' nearest non-excluded items."""
        child = col("child")
        should_visit = _score_upper_bound(
            child, self.features
        ) + _FLOAT_TOLERANCE >= col("floor")
        should_visit &= child["earlier_copies"] < col("need")
        for level in self.branches:
            probes = (
                _explode_children(probes, level)
                .filter(should_visit)
                .select(*probe_columns, "floor", "child.node")
            )
        scored = _explode_children(probes, self.cells).withColumn(
            "score", self._score(child)
        )
        return scored.filter(col("score") >= col("floor") - _FLOAT_TOLERANCE).select(
            *probe_columns, "child.item", "score"
        )

    def _score(self, item: Column) -> Column:
        return cosine(
            [col(name) for name in self.features],
            [item[name] for name in self.features],
        )


def _z_order_key(features: Sequence[str]) -> Column:
    """Return a unit vector's position on a Z-order curve with 30 bits per axis, as a sortable string."""
    max_coordinate = (1 << 2 * _BITS_PER_WORD) - 1
    quantized = [
        ((col(name) + 1) * (max_coordinate / 2)).cast("bigint") for name in features
    ]

    def interleave_bits(shift: int) -> Column:
        # Parsing binary digits in base 2 ** n spaces them n bits apart.
        words = (
            shiftright(coordinate, shift).bitwiseAND((1 << _BITS_PER_WORD) - 1)
            for coordinate in quantized
        )
        spread_bits = (
            conv(F.bin(word), 1 << len(features), 10).cast("bigint") for word in words
        )
        interleaved = reduce(
            add, (shiftleft(bits, axis) for axis, bits in enumerate(spread_bits))
        )
        return lpad(F.hex(interleaved), _BITS_PER_WORD, "0")

    return concat(interleave_bits(_BITS_PER_WORD), interleave_bits(0))


def _to_bounding_boxes(items: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert each item to a single-point bounding box. Zero vectors are counted but have null bounds."""
    is_zero_vector = is_zero(map(col, features))
    bounds = {
        f"{side}_{name}": when(~is_zero_vector, col(name))
        for side in ("low", "high")
        for name in features
    }
    return items.withColumns(
        {
            "size": lit(1),
            "zeros": is_zero_vector.cast("int"),
            "earlier_copies": lit(0),
            **bounds,
        }
    )


def _build_parent_level(
    boxes: DataFrame,
    child_columns: Sequence[str],
    fan_out: int,
    features: Sequence[str],
) -> DataFrame:
    """Group every ``fan_out`` consecutive boxes under a parent box that collects their ``child_columns``."""
    parents = boxes.groupBy(expr(f"node div {fan_out}").alias("parent")).agg(
        F.min("curve").alias("curve"),
        F.sum("size").alias("size"),
        F.sum("zeros").alias("zeros"),
        F.min("earlier_copies").alias("earlier_copies"),
        *(F.min(f"low_{name}").alias(f"low_{name}") for name in features),
        *(F.max(f"high_{name}").alias(f"high_{name}") for name in features),
        sort_array(collect_list(struct(*child_columns))).alias("children"),
    )
    return materialize(parents.withColumnRenamed("parent", "node"), "nodes")


def _with_preceding_duplicate_counts(
    cells: DataFrame, features: Sequence[str], cell_size: int
) -> DataFrame:
    """Return the cells' boxes. A cell with one distinct vector also counts preceding duplicates, which rank first on ties."""
    boxes = cells.drop("children")
    low, high = (
        array(*(f"{side}_{name}" for name in features)) for side in ("low", "high")
    )
    with_vector = boxes.withColumn(
        "vector", when((low == high) & col("zeros").isin(0, col("size")), low)
    )
    first_nodes = with_vector.groupBy("vector").agg(F.min("node").alias("first_node"))
    preceding_duplicates = zeroifnull(col("node") - col("first_node")) * cell_size
    return (
        join_lookup(with_vector, first_nodes, "vector", "left")
        .withColumn("earlier_copies", preceding_duplicates)
        .select(*boxes.columns)
    )


def _with_children(df: DataFrame, level: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with that node's ``children``. Rows without a node start at the root."""
    if "node" in df.columns:
        return join_lookup(df, level.select("node", "children"), "node").drop("node")
    return df.withColumn("children", level.select("children").scalar())


def _explode_children(df: DataFrame, level: DataFrame) -> DataFrame:
    return (
        _with_children(df, level)
        .withColumn("child", explode("children"))
        .drop("children")
    )


def _score_bound(
    box: Column,
    features: Sequence[str],
    distances: list[Column],
    combine: Callable[..., Column],
) -> Column:
    """Return a bound on the scores in a box, accounting for its zero vectors, which score 0."""
    all_scores_zero = is_zero(map(col, features)) | (box["zeros"] == box["size"])
    return when(all_scores_zero, 0.0).otherwise(
        combine(cosine_from_differences(distances), when(box["zeros"] > 0, 0.0))
    )


def _score_upper_bound(box: Column, features: Sequence[str]) -> Column:
    min_distances = [
        greatest(
            box[f"low_{name}"] - col(name), col(name) - box[f"high_{name}"], lit(0.0)
        )
        for name in features
    ]
    return _score_bound(box, features, min_distances, greatest)


def _score_lower_bound(box: Column, features: Sequence[str]) -> Column:
    max_distances = [
        greatest(col(name) - box[f"low_{name}"], box[f"high_{name}"] - col(name))
        for name in features
    ]
    return _score_bound(box, features, max_distances, least)
