"""Tests for the embedding similarity join, checked against a brute-force pairwise comparison."""

import math
from itertools import product

import numpy as np
import pytest

from fenceline.llm.embedding_dedup import assign_cells, cluster_similar_vectors
from tests.llm.corpora import (
    collect_sorted_by_id,
    brute_force_components,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows, element_type="double"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def outcome(clustered):
    return [
        (row.vec_id, row.n_links, row.component_id, row.kept)
        for row in collect_sorted_by_id(clustered, "vec_id")
    ]


@pytest.mark.parametrize(
    ("width", "block_rows", "max_pivots"), [(4, 25, 100), (16, 60, 3), (16, 4096, 100)]
)
def test_links_and_components_match_brute_force(spark, width, block_rows, max_pivots):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(20, width))[np.minimum(rng.integers(30, size=300), 19)]
    vectors = np.vstack(
        [
            rng.normal(size=(200, width)),
            centroids + rng.normal(size=centroids.shape) * 0.23,
        ]
    )
    vectors = (
        rng.permutation(np.vstack([vectors, vectors[-20:], vectors[:10] * 8]))
        .astype(np.float32)
        .astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    expected = brute_force_components(len(vectors), lambda a, b: is_similar[a, b])
    clustered = cluster_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()), "float"),
        0.95,
        block_rows,
        max_pivots,
    )
    assert outcome(clustered) == [
        (i, n_links, component_id, i == component_id)
        for i, (n_links, component_id) in enumerate(expected)
    ]


def test_vectors_on_cell_boundaries_are_linked_exactly_once(spark):
    vectors = np.array(
        [vector for vector in product(range(-3, 4), repeat=3) if any(vector)], float
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    expected = brute_force_components(len(vectors), lambda a, b: is_similar[a, b])
    clustered = cluster_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_rows=8
    )
    assert [
        (n_links, component_id) for _, n_links, component_id, _ in outcome(clustered)
    ] == expected


@pytest.mark.parametrize(("n_pivots", "largest_share"), [(256, 0.2), (4096, 0.06)])
def test_uniform_vectors_probe_smaller_fraction_of_cells_with_more_pivots(
    n_pivots, largest_share
):
    vectors = np.random.default_rng(3).normal(size=(500 + n_pivots, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, probed_cells = assign_cells(
        unit_vectors[:500], unit_vectors[500:], math.sqrt(2 - 2 * 0.95)
    )
    assert len(probed_cells.flatten()) < largest_share * 500 * n_pivots


def test_invalid_vectors_and_mismatched_dimensions_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ] * 2
    clustered = cluster_similar_vectors(
        make_embeddings_df(
            spark, enumerate([*invalid_vectors, [1.0], [1.0, 0.0], [1.0, 0.0, 0.0]])
        )
    )
    assert outcome(clustered) == [
        (i, 0, i, True) for i in range(len(invalid_vectors) + 3)
    ]


def test_handles_threshold_ties_extreme_magnitudes_duplicate_or_null_ids_and_conflicting_columns(
    spark,
):
    at_threshold = [(0, [1.0, 0.0, 0.0, 0.0, 0.0]), (1, [19.0, 5.0, 3.0, 2.0, 1.0])]
    extreme_magnitudes = [(2, [1e300, 1e300]), (3, [1e-300, 1e-300])]
    embeddings = with_conflicting_columns(
        make_embeddings_df(
            spark,
            [*at_threshold, *extreme_magnitudes, (4, [2.0]), (4, [2.0]), (None, [2.0])],
        ),
        "key",
        "cell",
        "kept",
    )
    assert outcome(cluster_similar_vectors(embeddings)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (None, 0, None, True),
    ]


def test_handles_empty_input(spark):
    assert cluster_similar_vectors(make_embeddings_df(spark, [])).collect() == []
