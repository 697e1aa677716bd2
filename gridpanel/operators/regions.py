"""Connected regions of grid cells, on a grid that closes on itself from east to west."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from gridpanel.grid import NORTH_GRID, GridSpec


def region_labels(cell_ids: np.ndarray, grid: GridSpec = NORTH_GRID) -> np.ndarray:
    """The smallest cell id that steps between adjacent cells lead to, for each of these distinct cells.

    Cells touch to the north, south, east and west; the first and the last column are neighbours.
    """
    order = np.argsort(cell_ids)
    cells = cell_ids[order]
    row, col = np.divmod(cells, grid.cols)
    links = []
    for other in (row * grid.cols + (col + 1) % grid.cols, np.where(row + 1 < grid.rows, cells + grid.cols, -1)):
        at = np.minimum(np.searchsorted(cells, other), max(0, len(cells) - 1))
        here = np.flatnonzero(cells[at] == other) if len(cells) else at
        links.append(np.stack([here, at[here]]))
    a, b = np.concatenate(links, axis=1)
    label = np.arange(len(cells))  # every cell points to one of its region that is not larger
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
    out = np.empty_like(cell_ids)
    out[order] = cells[label]
    return out


def label_regions(cells: DataFrame, by: str, cell_id: str = "cell_id", grid: GridSpec = NORTH_GRID) -> DataFrame:
    """Add ``region``, the smallest cell id of the connected region that each cell of a group ``by`` lies in.

    ``cells`` has each cell once in a group, so one task never holds more than the grid's cells.
    """
    def label(table: pa.Table) -> pa.Table:
        return table.append_column("region", pa.array(region_labels(table[cell_id].to_numpy(), grid), pa.int64()))

    return cells.groupBy(by).applyInArrow(label, StructType([*cells.schema, StructField("region", LongType())]))
