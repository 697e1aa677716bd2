"""Jobs compared with DuckDB statements of the same results over the stored tables."""

from __future__ import annotations

import os

import pytest

from gridpanel.plans import (
    events,
    events_sql,
    heatmap,
    heatmap_sql,
    model,
)
from gridpanel.testing import compare_in_duckdb, duckdb_connection
PANEL_CASES = [
    ("event_feature_panel", events.event_feature_panel, events_sql.EVENT_FEATURE_PANEL_SQL),
    ("active_cells_panel", events.active_cells_panel, events_sql.ACTIVE_CELLS_PANEL_SQL),
    ("panel_class_balance", events.panel_class_balance, events_sql.PANEL_CLASS_BALANCE_SQL),
    ("heatmap_level_frames", heatmap.heatmap_level_frames, heatmap_sql.HEATMAP_LEVEL_FRAMES_SQL),
    ("stencil_neighbors", heatmap.stencil_neighbors, heatmap_sql.STENCIL_NEIGHBORS_SQL),
    ("next_month_label_panel", events.next_month_label_panel, events_sql.NEXT_MONTH_LABEL_PANEL_SQL),
    ("level_frame_files", heatmap.level_frame_files, heatmap_sql.LEVEL_FRAME_FILES_SQL),
    ("standard_scale", model.standard_scale, events_sql.STANDARD_SCALE_SQL),
]


@pytest.mark.parametrize("name,job,sql", PANEL_CASES, ids=[c[0] for c in PANEL_CASES])
def test_panel_job_matches_sql(spark, tmp_path, sf001, name, job, sql):
    ok, msg = compare_in_duckdb(duckdb_connection(sf001), job(spark, sf001), sql, str(tmp_path / name))
    assert ok, msg
