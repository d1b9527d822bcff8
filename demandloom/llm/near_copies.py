"""Find near-duplicate documents by Jaccard similarity of word shingles, using a block matmul.

If A is the document-shingle incidence matrix, the intersection sizes are the entries of A times
its transpose. Similar rows are grouped into blocks of bounded size, and each task multiplies one
pair of blocks (a tile). Prefix and size filters prune nearly all rows and tiles beforehand, with
no false negatives.

Matching pairs are never shuffled: a tile returns only each row's link count and a spanning forest.
Identical sets are multiplied only once. A large cluster of near duplicates is first connected using
a few tiles per block, after which its other internal tiles can't change any connected component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from demandloom.llm.arrays import concat_ranges, find_runs, unpack_cells
from demandloom.llm.components import find_connected_components
from demandloom.llm.grouping import join_ids, deduplicate_by_id, with_group_aggregates
from demandloom.llm.incidence import build_incidence_matrix
from demandloom.llm.tables import read_documents
from demandloom.sources.scratch import stage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_ENTRIES = 2**20

# Approximate maximum rows per block, regardless of row length. Bounds a tile's overlap matrix.
_BLOCK_ROWS = 256
# Columns that contribute to more than this fraction of a tile's pairs use dense multiplication.
_DENSITY_THRESHOLD = 1 / 256
_BATCH_VALUES = 2**21


def find_near_copies(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each integer ``doc_id``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent``. A connected component is identified by its minimum id. A text that is
    null or has no words is never linked. Rows with a null id are dropped, and the rest are
    deduplicated by id. ``block_entries`` only controls memory use per task.

    Counting the links among n distinct near duplicates is O(n^2), distributed over tiles. If
    ``count_links`` is false, ``n_links`` is omitted and finding the components is roughly O(n).
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    shingle_sets, rows = build_incidence_matrix(
        documents, width, percent, block_entries
    )
    rows = _with_blocks(rows.withColumn("crowd", lit("")), block_entries)
    known_links = None
    if not count_links and not rows.filter("n_parts > 1").isEmpty():
        rows, known_links = _link_skewed_groups(rows, percent, block_entries)
    tile_results = stage(
        _multiply_tiles(rows, _find_candidate_blocks(rows, percent), percent)
    )
    links = tile_results.select("doc_id", "root")
    roots = find_connected_components(
        links if known_links is None else links.union(known_links)
    )

    # Propagate link counts and roots to duplicates by aggregation: groups may be too large to join.
    link_stats = tile_results.selectExpr(
        "doc_id AS representative", "root", "n_links"
    ).unionByName(roots.selectExpr("node AS representative", "root", "0L AS n_links"))
    members = shingle_sets.withColumns({"root": col("doc_id"), "n_links": lit(0)})
    aggregated = with_group_aggregates(
        members.unionByName(link_stats, allowMissingColumns=True),
        ["representative"],
        "root",
        minima={"component_id": col("root")},
        sums={"n_unequal": col("n_links")},
    )
    link_count_exprs = ["n_unequal + copies - 1 AS n_links"] if count_links else []
    per_document = aggregated.filter("doc_id IS NOT NULL")
    return per_document.selectExpr(
        "doc_id", "size AS n_shingles", "component_id", *link_count_exprs
    )


def drop_near_copies(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Drop near duplicates, keeping the unchanged row with the minimum id in each component."""
    documents = deduplicate_by_id(documents, "doc_id")
    components = find_near_copies(documents, width, percent, count_links=False)
    duplicate_ids = stage(components.filter("doc_id != component_id").select("doc_id"))
    return join_ids(documents, duplicate_ids, "doc_id", "left_anti")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate component."""
    return find_near_copies(read_documents(spark, data_dir), count_links=False)


def count_overlaps(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Multiply one block of packed rows by the transpose of another to get intersection sizes.

    The result is the sum of one outer product per column. Sparse columns are accumulated pair by
    pair, and the rest are multiplied in dense panels.
    """
    (left_columns,), left_lengths = unpack_cells(left, 1)
    (right_columns,), right_lengths = unpack_cells(right, 1)
    n_left, n_rows = len(left), len(left) + len(right)
    rows = np.repeat(
        np.arange(n_rows, dtype=np.int32), np.append(left_lengths, right_lengths)
    )
    columns = np.append(left_columns, right_columns)
    order = np.argsort(columns, kind="stable")
    rows, (starts, lengths) = rows[order], find_runs(columns[order])
    left_counts = np.add.reduceat(rows < n_left, starts, dtype=np.int64)
    right_counts = lengths - left_counts
    overlaps = np.zeros((n_left, len(right)), np.int64)
    n_pairs = left_counts * right_counts

    dense_columns = np.flatnonzero(n_pairs > _DENSITY_THRESHOLD * overlaps.size)
    for batch in _batch_by_cost(dense_columns, np.full(len(dense_columns), n_rows)):
        panel = np.zeros((n_rows, len(batch)), np.float32)
        panel_columns = np.repeat(np.arange(len(batch)), lengths[batch])
        panel[rows[concat_ranges(starts[batch], lengths[batch])], panel_columns] = 1
        overlaps += (panel[:n_left] @ panel[n_left:].T).astype(np.int64)

    sparse_columns = np.flatnonzero(
        (n_pairs > 0) & (n_pairs <= _DENSITY_THRESHOLD * overlaps.size)
    )
    for batch in _batch_by_cost(sparse_columns, n_pairs[sparse_columns]):
        n_matches = np.repeat(right_counts[batch], left_counts[batch])
        match_starts = np.repeat(starts[batch] + left_counts[batch], left_counts[batch])
        left_rows = np.repeat(
            rows[concat_ranges(starts[batch], left_counts[batch])], n_matches
        )
        np.add.at(
            overlaps,
            (left_rows, rows[concat_ranges(match_starts, n_matches)] - n_left),
            1,
        )
    return overlaps


def _batch_by_cost(columns: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    starts, lengths = find_runs(np.cumsum(costs) // _BATCH_VALUES)
    return [columns[start : start + length] for start, length in zip(starts, lengths)]


def _row_weight(block_entries: int) -> Column:
    return least(
        greatest("size", lit(block_entries // _BLOCK_ROWS)), lit(block_entries)
    )


def _with_blocks(rows: DataFrame, block_entries: int) -> DataFrame:
    """Assign a ``block`` by the blocking key ``home``, salting large groups into ``n_parts``."""
    rows = with_group_aggregates(
        rows, ["home"], "doc_id", sums={"n_entries": _row_weight(block_entries)}
    )
    return stage(
        rows.withColumn("n_parts", ceil(col("n_entries") / block_entries))
        .withColumn("part", pmod(xxhash64("doc_id"), "n_parts"))
        .withColumn("block", xxhash64("home", "part"))
        .drop("n_entries")
    )


def _link_skewed_groups(
    rows: DataFrame, percent: int, block_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Compare each skewed group's parts along a binary tree; return reblocked rows and the links.

    A resulting component that is larger than one block is labeled in ``crowd`` and gets its own
    blocks. For all other rows, ``crowd`` stays empty.
    """
    adjacent_parts = expr(
        "array_distinct(array(part, (part - 1) DIV 2, 2 * part + 1, 2 * part + 2))"
    )
    skewed_rows = rows.filter("n_parts > 1")
    candidates = skewed_rows.withColumn("part", explode(adjacent_parts)).filter(
        "part < n_parts"
    )
    candidates = candidates.select("doc_id", xxhash64("home", "part").alias("visited"))
    roots = find_connected_components(
        _multiply_tiles(skewed_rows, candidates, percent).select("doc_id", "root")
    )

    with_roots = skewed_rows.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
    with_load = with_group_aggregates(
        with_roots, ["root"], "doc_id", sums={"load": _row_weight(block_entries)}
    )
    is_oversized = col("load") > block_entries
    updated_columns = {
        "crowd": when(is_oversized, col("root").cast("string")).otherwise(""),
        "home": when(is_oversized, xxhash64("root")).otherwise(col("home")),
    }
    reblocked = _with_blocks(
        with_load.withColumns(updated_columns).drop("root", "load"), block_entries
    )
    return reblocked.unionByName(rows.filter("n_parts = 1")), roots


def _find_candidate_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Pair each ``doc_id`` with every block that may contain a match, including its own.

    A candidate block needs a row that passes the size filter, shares a prefix column, and isn't in
    the same oversized component (``crowd``).
    """

    def passes_size_filter(min_size_col: str, max_size_col: str) -> Column:
        return (100 * col(max_size_col) >= percent * col("other.smallest")) & (
            100 * col("other.largest") >= percent * col(min_size_col)
        )

    entries = rows.select(
        "doc_id", "size", "block", "crowd", explode("prefix").alias("column")
    )
    agg_exprs = map(
        expr, ["count(*) AS n_rows", "min(size) AS smallest", "max(size) AS largest"]
    )
    prefix_index = stage(entries.groupBy("column", "crowd", "block").agg(*agg_exprs))
    other_blocks = prefix_index.selectExpr(
        "column", "crowd AS other_crowd", "struct(block, smallest, largest) AS other"
    )
    # Join components before blocks, so pairs within an oversized component are never generated.
    block_pairs = (
        prefix_index.join(other_blocks.drop("other").distinct(), "column")
        .filter("crowd = '' OR crowd != other_crowd")
        .join(other_blocks, ["column", "other_crowd"])
        .filter("block != other.block OR n_rows > 1")
        .filter(passes_size_filter("smallest", "largest"))
        .select("column", "block", "other")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    candidates = entries.hint("merge").join(block_pairs, ["column", "block"])
    candidates = candidates.filter(passes_size_filter("size", "size"))
    return candidates.selectExpr("doc_id", "other.block AS visited").distinct()


def _multiply_tiles(rows: DataFrame, visits: DataFrame, percent: int) -> DataFrame:
    """Return ``n_links`` and the minimum reachable id for each linked ``doc_id`` in each tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("doc_id", "size", "copies")
        )
        blocks, left_blocks, right_blocks = (
            tile[name].to_numpy() for name in ("block", "first", "second")
        )
        left = np.flatnonzero(blocks == left_blocks)
        right = np.flatnonzero(blocks == right_blocks)
        packed_rows = tile["columns"].to_numpy()
        overlaps = count_overlaps(
            packed_rows[left].tolist(), packed_rows[right].tolist()
        )
        is_link = 100 * overlaps >= percent * (
            sizes[left, None] + sizes[right] - overlaps
        )
        if left_blocks[0] == right_blocks[0]:
            is_link = np.triu(is_link, 1)
        a, b = (
            side[indices] for side, indices in zip((left, right), np.nonzero(is_link))
        )
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
        result = {
            "doc_id": ids,
            "root": _find_component_roots(ids, a, b),
            "n_links": n_links,
        }
        return pa.table({name: values[n_links > 0] for name, values in result.items()})

    tile_keys = {
        "first": least("block", "visited"),
        "second": greatest("block", "visited"),
    }
    rows = rows.select("doc_id", "size", "copies", "block", "columns")
    tile_rows = rows.join(visits, "doc_id").withColumns(tile_keys)
    return tile_rows.groupBy(*tile_keys).applyInArrow(
        multiply_tile, "doc_id long, root long, n_links long"
    )


def _find_component_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's component, given edges between rows ``a`` and ``b``."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    parents = np.arange(len(ids))
    a = ranks[a]
    b = ranks[b]
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return sorted_ids[parents[ranks]]
