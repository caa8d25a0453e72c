"""Test that exact search above the broadcast threshold prunes most tiles and matches brute force."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tillroll.functions.vectors import normalize_rows
from tillroll.operators import nearest_vectors
from tillroll.operators.pivots import CELL_COLUMN


@pytest.mark.parametrize("one_per", [None, "brand"])
def test_search_prunes_most_cells_and_matches_brute_force(spark, monkeypatch, one_per):
    normal = np.random.default_rng(0).standard_normal
    entries = np.repeat(normal((20, 24)), 100, axis=0) + 0.15 * normal((2000, 24))
    # Duplicates of one vector make up a third of the index, and a few probes are outliers.
    entries = np.vstack([entries, np.tile(entries[0], (1000, 1))])
    probes = np.vstack([entries[:600:3] + 0.1 * normal((200, 24)), normal((5, 24))])
    scores = normalize_rows(probes) @ normalize_rows(entries).T
    expected = []
    for probe, probe_scores in enumerate(scores):
        best_by_group = {}
        for entry in np.argsort(-probe_scores.round(12), kind="stable").tolist():
            best_by_group.setdefault(entry // 10 if one_per else entry, entry)
        for rank, entry in enumerate(list(best_by_group.values())[:3], start=1):
            expected.append(
                (probe, entry, entry // 10, float(probe_scores[entry]), rank)
            )

    probe_cell_pairs = []
    cells = set()
    original_search = nearest_vectors.search_in_tiles

    def spy_search(probes_df, sharded_index_df, *args):
        probe_cell_pairs.extend(probes_df.select("probe", CELL_COLUMN).collect())
        cells.update(sharded_index_df.select(CELL_COLUMN).distinct().collect())
        return original_search(probes_df, sharded_index_df, *args)

    monkeypatch.setattr(nearest_vectors, "search_in_tiles", spy_search)
    index_rows = [
        (entry, entry // 10, vector) for entry, vector in enumerate(entries.tolist())
    ]
    result_df = nearest_vectors.find_nearest_neighbors(
        spark.createDataFrame(
            enumerate(probes.tolist()), "probe int, embedding array<double>"
        ),
        spark.createDataFrame(
            index_rows, "entry int, brand int, embedding array<double>"
        ),
        "probe",
        ["entry"],
        count=3,
        max_broadcast_bytes=0,
        tile_rows=100,
        one_per=one_per,
    )
    assert_same_rows(result_df, expected)
    assert len(cells) >= 20 and len(probe_cell_pairs) < 0.15 * len(probes) * len(cells)
    num_cells_pruned_for_inliers = len(cells) - len(
        {cell for probe, cell in probe_cell_pairs if probe < 200}
    )
    assert num_cells_pruned_for_inliers >= 14
