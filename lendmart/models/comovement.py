"""Cluster the industries in each region by turnover correlation.

Each pair of series is compared over its overlapping months, so pairs cannot be pruned without losing exactness. To
avoid materialising pairs as rows, a region's industries are hashed into blocks, and each pair of blocks (a tile) is
correlated by matrix multiplication in one task. The task emits only a spanning forest: fewer edges than industries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.components import find_connected_components
from lendmart.operators.skew import with_group_aggregates
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources.storage import checkpoint

INDUSTRIES_PER_BLOCK = 1000


def find_comovement_groups(
    observations: DataFrame,
    min_correlation: float = 0.7,
    min_months: int = 24,
    block_size: int = INDUSTRIES_PER_BLOCK,
) -> DataFrame:
    """Return one row per region and industry, with its group's lowest industry code and size.

    ``observations`` has one ``value`` per ``region_code``, ``industry_code`` and ``month``. Groups are connected
    components, where an edge needs at least ``min_months`` of overlap and a correlation of at least ``min_correlation``.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_correlation, min_months)

    pickle_modules_by_value(__name__)
    tiles = _build_tiles(observations, block_size).groupBy(
        "region_code", "low_block", "high_block"
    )
    forests = checkpoint(
        tiles.applyInArrow(
            build_spanning_forest, "region_code string, node string, parent string"
        )
    )
    roots = find_connected_components(forests.filter("parent < node"), ["region_code"])
    members = (
        forests.unionByName(roots)
        .groupBy("region_code", "node")
        .agg(*aliased_exprs(group_code="min(parent)"))
    )
    with_sizes = with_group_aggregates(
        members,
        ["region_code", "group_code"],
        "node",
        *aliased_exprs(group_size="count(*)"),
    )
    return with_sizes.selectExpr(
        "region_code", "node AS industry_code", "group_code", "group_size"
    )


def _build_tiles(observations: DataFrame, block_size: int) -> DataFrame:
    """Hash each industry's series to a block and replicate it to every tile in its region that includes that block."""
    series = observations.groupBy("region_code", "industry_code").agg(
        *aliased_exprs(points="collect_list(struct(month, value))")
    )
    block_count_exprs = aliased_exprs(blocks=f"int(ceil(count(*) / {block_size}))")
    replicated = with_group_aggregates(
        series, ["region_code"], "industry_code", *block_count_exprs
    ).selectExpr(
        "*",
        "int(pmod(xxhash64(industry_code), blocks)) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    return replicated.select(
        "region_code",
        "industry_code",
        "block",
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
        *aliased_exprs(months="points.month", values="points.value"),
    )


def _link_tile(tile: pa.Table, min_correlation: float, min_months: int) -> pa.Table:
    """Map each industry to the lowest code in its component within the tile. Only diagonal tiles emit root nodes."""
    tile = tile.sort_by("industry_code")
    block, low, high = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    series = _as_matrix(
        tile["months"].combine_chunks(), tile["values"].combine_chunks()
    )
    adjacency = np.zeros((len(block), len(block)), dtype=bool)
    correlations = _pairwise_correlations(
        series[block == low], series[block == high], min_months
    )
    adjacency[np.ix_(block == low, block == high)] = correlations >= min_correlation
    parents = _connected_components(adjacency | adjacency.T)
    codes = tile["industry_code"]
    forest = pa.table(
        {
            "region_code": tile["region_code"],
            "node": codes,
            "parent": codes.take(parents),
        }
    )
    return forest.filter((low == high) | (parents != np.arange(len(block))))


def _as_matrix(months: pa.ListArray, values: pa.ListArray) -> np.ndarray:
    """Pivot to a matrix with one row per series and one column per month, with NaN for missing values."""
    unique_months, columns = np.unique(months.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(months), len(unique_months)), np.nan)
    matrix[months.value_parent_indices().to_numpy(), columns] = (
        values.flatten().to_numpy()
    )
    return matrix


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_months: int
) -> np.ndarray:
    """Return the Pearson correlation of each left/right row pair over its overlapping months, or NaN if undefined."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    n_overlap = left_mask @ right_mask.T

    def compute_moments(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
        scaled_var_x = n_overlap * (x**2 @ right_mask.T) - sum_x**2
        scaled_var_y = n_overlap * (left_mask @ (y**2).T) - sum_y**2
        return n_overlap * (x @ y.T) - sum_x * sum_y, scaled_var_x * scaled_var_y

    covariance, var_product = compute_moments(
        _centre_on_median(left), _centre_on_median(right)
    )
    # Ranks are small integers, so a constant series has exactly zero rank variance; raw values leave rounding error.
    _, rank_var_product = compute_moments(_ranks(left), _ranks(right))
    is_defined = (n_overlap >= min_months) & (rank_var_product > 0) & (var_product > 0)
    return covariance / np.sqrt(np.where(is_defined, var_product, np.nan))


def _centre_on_median(series: np.ndarray) -> np.ndarray:
    return np.nan_to_num(series - np.nanmedian(series, axis=1, keepdims=True))


def _ranks(series: np.ndarray) -> np.ndarray:
    ranks = np.array(
        [np.searchsorted(np.sort(row), row) for row in series], dtype=float
    ).reshape(series.shape)
    return np.where(np.isnan(series), 0, ranks)


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
