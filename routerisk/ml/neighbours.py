"""Exact k-nearest-neighbour search within each class, without an all-pairs comparison.

Each class is sorted by a few coordinates, all but the last quantised to a grid, and partitioned into blocks of
bounded size. The first pass searches a query's own block, giving an upper bound on the distance to its true
neighbours: the search radius. Later passes search the other blocks within that radius in the sort order, pruning
those whose bounding box lies outside it. All remaining points differ by more than the radius in the sort coordinates
alone, so the result is exact.

An outlier has few similar points in its own block, so its initial radius covers far too many blocks. Blocks are
therefore searched in expanding rings, tightening the radius after each one. A ring shuffles only the blocks that it
visits.

The search is fast when the quantised coordinates separate clusters and the last spreads the points within a cluster,
as the cell-level features and the log amount do.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routerisk.functions.expressions import aliased_exprs
from routerisk.ml.block_search import NEIGHBOUR_COLUMNS_DDL, search_block
from routerisk.operators.lookup import attach, filter_by_keys, checkpoint_and_check_size
from routerisk.operators.ordering import running_totals, with_position
from routerisk.operators.staging import checkpoint, stage_with
from routerisk.session import run_concurrently

BLOCK_SIZE = 1024

# Minimum growth factor of the ring width, so that any block is reached in a few passes.
_RING_GROWTH = 8

_RADIUS_EXPR = "array_max(distances)"


class NeighbourIndex:
    """An index of points (`label`, unique bigint `id`, `vector`) for nearest-neighbour search within each label.

    `sizes` gives the number of points per label. `axes` holds the vector indexes of the first sort coordinate, which
    is rounded to integers, and of the last; `grid` maps the axes between them to their step sizes. A point's
    `place` is its zero-based rank within its label.
    """

    def __init__(
        self,
        points: DataFrame,
        sizes: Mapping[int, int],
        axes: tuple[int, int],
        block_size: int = BLOCK_SIZE,
        grid: Mapping[int, float] | None = None,
    ):
        self._grid = {axes[0]: 1.0, **(grid or {})}
        self._last_axis = axes[1]
        self._block_size = block_size
        # This many block visits cost roughly as much as the fixed overhead of another pass.
        self._visits_per_pass = max(sum(sizes.values()) // 4, 64 * block_size)
        # The last block of a class includes the remainder, so that no block is too small to yield a search radius.
        self._last_blocks = {
            label: max(size // block_size - 1, 0) for label, size in sizes.items()
        }
        labels = sorted(sizes)
        offsets = dict(
            zip(labels, accumulate((sizes[label] for label in labels), initial=0))
        )
        # Precompute the sort keys as columns, so they are evaluated once per point rather than per comparison.
        sort_keys = {
            f"key_{index}": F.expr(expr) for index, expr in enumerate(self._key_parts())
        }
        sorted_points = with_position(
            points.withColumns(sort_keys), ["label", *sort_keys, "vector", "id"]
        )
        self._points = self._with_block(
            sorted_points.selectExpr(
                "label",
                f"position - {_case_by_label_sql(offsets)} AS place",
                "id",
                "vector",
            )
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the `k` nearest neighbours of each query point, excluding the point itself.

        `queries` identifies points by `label` and `place`, and must be unique on that key. Returns one row per
        query and `neighbour_id`, with the query's columns, the point's `id` and `vector`, and a `rank` of 0 for the
        nearest. The only point in a class is its own neighbour.
        """
        output_cols = [*queries.columns, "id", "vector"]
        results = self._search_blocks(self._with_block(queries), self._points, k)
        if not any(self._last_blocks.values()):
            return _explode_ranked_neighbours(results, output_cols)

        boxes, (cells, cells_are_small) = run_concurrently(
            queries.sparkSession,
            lambda: checkpoint(self._boxes()),
            lambda: checkpoint_and_check_size(self._cells()),
        )
        join_cells = partial(
            attach, table=cells, on=["label", "cell"], known_small=cells_are_small
        )
        boxes, boxes_are_small = checkpoint_and_check_size(
            self._with_fences(boxes, join_cells)
        )
        join_boxes = partial(
            attach, table=boxes, on=["label", "block"], known_small=boxes_are_small
        )
        results = checkpoint(
            self._with_is_final(join_boxes(results)).select(
                *results.columns, "is_final"
            )
        )
        final_dfs, prev_ring = [], 0
        while True:
            final_dfs.append(
                _explode_ranked_neighbours(results.filter("is_final"), output_cols)
            )
            pending = results.filter("NOT is_final").select(
                *output_cols, "block", "neighbours", "distances"
            )
            pending, metrics = stage_with(
                self._with_reach(checkpoint(pending), boxes, join_cells),
                queries="count(*)",
                reach="max(reach)",
                visits="sum(last_block - first_block)",
            )
            ring = self._next_ring(prev_ring, **metrics)
            results = self._search_ring(pending, join_boxes, prev_ring, ring, k)
            if ring >= (metrics["reach"] or 0):
                return reduce(
                    DataFrame.unionByName,
                    final_dfs,
                    _explode_ranked_neighbours(results, output_cols),
                )
            results = checkpoint(
                results.withColumn("is_final", F.expr(f"reach <= {ring}"))
            )
            prev_ring = ring

    def _next_ring(
        self, prev_ring: int, queries: int, reach: int | None, visits: int | None
    ) -> int:
        """Return the next ring's width in blocks per side: the full `reach` if it fits the per-pass visit budget."""
        if not queries or visits <= self._visits_per_pass:
            return reach or 0
        return max(self._visits_per_pass // (2 * queries), _RING_GROWTH * prev_ring, 1)

    def _search_ring(
        self,
        pending: DataFrame,
        join_boxes: Callable[[DataFrame], DataFrame],
        prev_ring: int,
        ring: int,
        k: int,
    ) -> DataFrame:
        """Update each query's neighbours from candidate blocks more than `prev_ring` and at most `ring` blocks away."""
        passthrough_cols = [
            column
            for column in pending.columns
            if column not in ("neighbours", "distances")
        ]
        blocks_expr = f"sequence(greatest(first_block, block - {ring}), least(last_block, block + {ring}))"
        axis_gaps = (
            f"greatest(low_{axis} - vector[{axis}], vector[{axis}] - high_{axis}, 0)"
            for axis in self._axes()
        )
        visits = checkpoint(
            pending.selectExpr("*", "block AS own_block", f"{_RADIUS_EXPR} AS radius")
            .withColumn("block", F.expr(f"explode({blocks_expr})"))
            .filter(f"abs(block - own_block) > {prev_ring}")
            .transform(join_boxes)
            .filter(
                f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in axis_gaps)}) <= radius"
            )
            .select("label", "block", "id", "vector", "radius")
        )
        block_results = self._search_blocks(
            visits, filter_by_keys(self._points, visits.select("label", "block")), k
        )
        pairs_expr = "arrays_zip(distances, neighbours)"
        candidates = (
            block_results.filter("array_min(distances) <= radius")
            .groupBy("id")
            .agg(*aliased_exprs(rivals=f"flatten(collect_list({pairs_expr}))"))
        )
        return (
            pending.join(candidates, "id", "left")
            .withColumn(
                "best",
                F.expr(
                    f"slice(sort_array(concat({pairs_expr}, coalesce(rivals, array()))), 1, {k})"
                ),
            )
            .selectExpr(
                *passthrough_cols,
                "best.neighbours AS neighbours",
                "best.distances AS distances",
            )
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "block",
            F.expr(
                f"least(place DIV {self._block_size}, {_case_by_label_sql(self._last_blocks)})"
            ),
        )

    def _axes(self) -> list[int]:
        return [*self._grid, self._last_axis]

    def _key_parts(self, shift: str = "") -> list[str]:
        """Return SQL expressions for the grid cell and last coordinate of `vector`, applying `shift` to every axis."""
        cell_exprs = (
            f"rint((vector[{axis}] {shift}) / {step}D)"
            for axis, step in self._grid.items()
        )
        return [*cell_exprs, f"vector[{self._last_axis}] {shift}"]

    def _sort_key(self, shift: str = "") -> str:
        """Return the sort key of `vector` as a SQL array, applying `shift` to every axis."""
        return _array_sql(self._key_parts(shift))

    def _boxes(self) -> DataFrame:
        """Compute each block's first and last sort key, and its bounding box over the sort coordinates."""
        bound_exprs = {
            name: _array_sql(f"{agg}_by({expr}, place)" for expr in self._key_parts())
            for name, agg in (("first_key", "min"), ("last_key", "max"))
        }
        for axis in self._axes():
            bound_exprs |= {
                f"low_{axis}": f"min(vector[{axis}])",
                f"high_{axis}": f"max(vector[{axis}])",
            }
        return self._points.groupBy("label", "block").agg(*aliased_exprs(**bound_exprs))

    def _cells(self) -> DataFrame:
        """Return each non-empty grid `cell` with the non-empty cells directly `before` and `after` it in sort order."""
        cell_exprs = {
            f"cell_{index}": expr for index, expr in enumerate(self._key_parts()[:-1])
        }
        cells = checkpoint(
            self._points.groupBy("label", *aliased_exprs(**cell_exprs))
            .agg(*aliased_exprs(start="min(place)", stop="max(place) + 1"))
            .selectExpr("label", f"{_array_sql(cell_exprs)} AS cell", "start", "stop")
        )
        return (
            cells.join(
                cells.selectExpr("label", "stop AS start", "cell AS before"),
                ["label", "start"],
                "left",
            )
            .join(
                cells.selectExpr("label", "start AS stop", "cell AS after"),
                ["label", "stop"],
                "left",
            )
            .select("label", "cell", "before", "after")
        )

    def _with_fences(
        self, boxes: DataFrame, join_cells: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add each block's fence keys: where the preceding non-empty cell ends and the following one begins."""
        pos_inf = "double('inf')"
        neg_inf = "double('-inf')"
        fences = (
            (
                "first_key",
                f"coalesce(array_append(before, {pos_inf}), array({neg_inf})) AS low_fence",
            ),
            (
                "last_key",
                f"coalesce(array_append(after, {neg_inf}), array({pos_inf})) AS high_fence",
            ),
        )
        for key_col, fence_expr in fences:
            cell = F.expr(f"slice({key_col}, 1, {len(self._grid)})")
            boxes = join_cells(boxes.withColumn("cell", cell)).selectExpr(
                *boxes.columns, fence_expr
            )
        return boxes

    def _with_is_final(self, results: DataFrame) -> DataFrame:
        """Flag queries whose search radius overlaps no other block, even if it extends into empty grid cells."""
        last_idx = len(self._grid)
        bounds = aliased_exprs(
            low=self._sort_key(f"- {_RADIUS_EXPR}"),
            high=self._sort_key(f"+ {_RADIUS_EXPR}"),
        )
        within_block = (
            f"(low > first_key OR low[{last_idx}] > first_key[{last_idx}] AND low > low_fence) AND "
            f"(high < last_key OR high[{last_idx}] < last_key[{last_idx}] AND high < high_fence)"
        )
        return results.select("*", *bounds).withColumn(
            "is_final", F.expr(f"coalesce({within_block} OR {_RADIUS_EXPR} = 0, true)")
        )

    def _search_blocks(
        self, queries: DataFrame, points: DataFrame, k: int
    ) -> DataFrame:
        lookup_fields = [
            points.schema[name]
            for name in ("id", "vector")
            if name not in queries.columns
        ]
        schema = StructType(
            [
                *queries.schema,
                *lookup_fields,
                *StructType.fromDDL(NEIGHBOUR_COLUMNS_DDL),
            ]
        )
        cogrouped = queries.groupBy("label", "block").cogroup(
            points.groupBy("label", "block")
        )
        axis = self._last_axis
        return cogrouped.applyInArrow(
            lambda block_queries, block: search_block(block_queries, block, k, axis),
            schema,
        )

    def _with_reach(
        self,
        queries: DataFrame,
        boxes: DataFrame,
        join_cells: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add the `first_block` and `last_block` within each query's search radius, and its `reach` in blocks.

        Both bounds of the search range are sorted together with the blocks' first keys, so a running count of
        block starts identifies the block containing each bound. A bound that extends only into empty cells is clamped
        to the query's own cell; otherwise the range would cover all of that cell's blocks, however small the radius.
        """
        block_starts = boxes.selectExpr(
            "label", "bigint(NULL) AS id", "first_key AS key", "1 AS starts"
        )
        cell_exprs = self._key_parts()[:-1]
        bound_exprs = []
        for sign, reaches_adjacent_cell in (("-", "<= before"), ("+", ">= after")):
            *shifted_cell, last_coord = self._key_parts(f"{sign} {_RADIUS_EXPR}")
            shifted_key = _array_sql([*shifted_cell, last_coord])
            clamped_key = _array_sql([*cell_exprs, last_coord])
            bound_exprs.append(
                f"IF({_array_sql(shifted_cell)} {reaches_adjacent_cell}, {shifted_key}, {clamped_key})"
            )
        bounds = join_cells(
            queries.withColumn("cell", F.expr(_array_sql(cell_exprs)))
        ).selectExpr(
            "label", "id", f"explode({_array_sql(bound_exprs)}) AS key", "0 AS starts"
        )
        running_counts = running_totals(
            block_starts.unionByName(bounds), ["label"], ["key", "id"], "starts"
        )
        block_ranges = (
            running_counts.filter("id IS NOT NULL")
            .selectExpr("id", "greatest(starts_running - 1, 0) AS block")
            .groupBy("id")
            .agg(*aliased_exprs(first_block="min(block)", last_block="max(block)"))
        )
        return queries.join(block_ranges, "id").selectExpr(
            "*", "greatest(block - first_block, last_block - block) AS reach"
        )


def _array_sql(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def _case_by_label_sql(values: Mapping[int, int]) -> str:
    return f"CASE label {' '.join(f'WHEN {label} THEN {value}L' for label, value in values.items())} END"


def _explode_ranked_neighbours(results: DataFrame, columns: list[str]) -> DataFrame:
    neighbours_expr = "IF(size(neighbours) = 0, array(id), neighbours)"
    return results.selectExpr(
        *columns, f"posexplode({neighbours_expr}) AS (rank, neighbour_id)"
    )
