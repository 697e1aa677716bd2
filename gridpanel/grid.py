"""The equal-angle grid every spatial step shares."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GridSpec:
    """An equal-angle latitude/longitude grid.

    ``origin`` says where row 0 lies: ``"south"`` puts it at latitude -90,
    ``"north"`` at latitude 90.  Cell sizes are ``180 / rows`` and ``360 / cols``
    degrees, computed in double precision (1.8 for the default 100 x 200 grid).
    """

    rows: int = 100
    cols: int = 200
    origin: str = "south"

    def __post_init__(self) -> None:
        if self.origin not in ("south", "north"):
            raise ValueError(f"origin must be 'south' or 'north', not {self.origin!r}")
        if self.rows <= 0 or self.cols <= 0:
            raise ValueError("rows and cols must be positive")

    @property
    def lat_step(self) -> float:
        return 180.0 / self.rows

    @property
    def lon_step(self) -> float:
        return 360.0 / self.cols

    @property
    def n_cells(self) -> int:
        return self.rows * self.cols

    def flipped(self) -> "GridSpec":
        return GridSpec(self.rows, self.cols, "north" if self.origin == "south" else "south")


SOUTH_GRID = GridSpec(100, 200, "south")
NORTH_GRID = GridSpec(100, 200, "north")
