"""Test that hard negative mining with angle-bound pruning matches brute-force scoring. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from priceloom.llm import angles
from priceloom.llm.hard_negatives import (
    AngleIndex,
    MiningConfig,
    mine_hard_negatives,
    search_tile,
)
from priceloom.storage.scratch import materialize

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"
SMALL_BLOCK_CONFIG = MiningConfig(
    directions=6, fitted_rows=50, block_rows=37, batch_anchors=9
)
CONFLICTING_COLUMNS = "vector norm angles block batch position score window rank is_anchor chosen a.b".split()


def brute_force_triplets(rows, is_anchor, config):
    """Return the expected triplets by computing the exact score of every anchor against every row."""
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and abs(x) < 1e15 for x in embedding
        ):
            row = label, [math.floor(config.scale * x) for x in embedding]
            valid_rows[vec_id] = max(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor in filter(is_anchor, valid_rows):
        label, vector = valid_rows[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, (_, other) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == label
        ][: config.positives]:
            low, high = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            hard_negatives = [
                vec_id
                for vec_id in ranked_ids
                if valid_rows[vec_id][0] != label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def make_clusters(count, spread):
    """Return vectors sampled around six orthogonal centroids, and each vector's cluster ID."""
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(6, size=count)
    return np.eye(6, 8)[cluster_ids] + rng.normal(0, spread, (count, 8)), cluster_ids


def make_edge_case_rows():
    rng = np.random.default_rng(1)
    vectors, cluster_ids = make_clusters(400, spread=0.3)
    vectors *= rng.uniform(0.3, 2, (400, 1))
    # Skew the data: a third of the rows share one vector, and a third share one label.
    vectors[::3] = vectors[0]
    labels = np.where(
        rng.random(400) < 1 / 3, 0, np.where(rng.random(400) < 0.2, 7, cluster_ids)
    )
    rows = [
        (i - 20, vector, f"l{label}")
        for i, (vector, label) in enumerate(zip(vectors.tolist(), labels))
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e30],
        [-0.001],
        [0.5] * 11,
        [900.0, -3.0],
    ]
    rows += [(1000 + 5 * i, vector, "l1") for i, vector in enumerate(edge_case_vectors)]
    rows += [
        (2000, [1.0], None),
        (None, [1.0], "l1"),
        (2005, [1.0], "alone"),
        rows[30],
        (15, [1.0, 1.0], "l9"),
    ]
    return [*rows, (2010, [1.0, 0.5], "opposed"), (2015, [-1.0, 0.5], "opposed")]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(positives=2, negatives=7, most_percent=100, scale=4),
        SMALL_BLOCK_CONFIG,
    ],
)
def test_mining_matches_brute_force(spark, mining):
    rows = make_edge_case_rows()
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )
    triplets_df = mine_hard_negatives(embeddings, col("vec_id") % 5 == 0, mining)
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0, mining)
    assert len(expected) > 500
    assert sorted(map(tuple, triplets_df.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(0, [0.0], "a"), (1, [], "a"), (2, None, "b")]])
def test_returns_no_triplets_without_valid_negatives(spark, rows):
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), lit(True)
    )
    assert (triplets_df.collect(), dict(triplets_df.dtypes)["rank"]) == ([], "int")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(-3, 3) | st.integers(-(10**8), 10**8), min_size=3, max_size=3
        ),
        min_size=1,
    )
)
def test_score_bounds_hold_for_parallel_opposite_and_zero_vectors(vectors):
    matrix = np.array(
        [[factor * x for x in vector] for vector in vectors for factor in (1, 3, -1, 0)]
    )
    norms, centroid_angles = angles.compute_norms_and_angles(
        matrix, angles.fit_centroids(matrix, 4)
    )
    for vector, norm, vector_angles in zip(matrix, norms, centroid_angles):
        lower, upper = angles.score_bounds(
            norm, vector_angles, norms, centroid_angles.T
        )
        assert np.all((lower <= matrix @ vector) & (matrix @ vector <= upper))


def test_prunes_most_rows_and_distant_blocks_on_clustered_data(spark, monkeypatch):
    vectors, cluster_ids = make_clusters(1200, spread=0.04)
    columns = {
        "vec_id": range(1200),
        "label": cluster_ids,
        "vector": np.floor(256 * vectors).astype(int).tolist(),
    }
    quantized_df = spark.createDataFrame(pa.table(columns)).withColumn(
        "is_anchor", col("vec_id") < 10
    )
    index = AngleIndex.of(quantized_df, SMALL_BLOCK_CONFIG, materialize)
    assert (
        index.rows.groupBy("block").count().agg(F.max("count")).first()[0]
        == SMALL_BLOCK_CONFIG.block_rows
    )
    probes = index.anchors.withColumn(
        "windows", expr("array(struct(32000L AS low, 62000L AS high))")
    )
    assert (
        0
        < index.visits(probes, "0", "1199").count()
        < 0.35 * 10 * index.outlines.count()
    )

    scored_counts, original_inner = [], angles.inner
    monkeypatch.setattr(
        angles,
        "inner",
        lambda left, right: scored_counts.append(len(left))
        or original_inner(left, right),
    )
    search_tile(probes.toArrow(), index.rows.toArrow(), 3, among_kin=False)
    assert len(scored_counts) == 10 and sum(scored_counts) < 0.01 * 10 * 1200


@pytest.mark.parametrize(
    ("size", "kind"), [(2**10, np.float32), (2**12, np.float64), (2**27, np.int64)]
)
def test_distinguishes_scores_differing_by_one_at_any_magnitude(size, kind):
    vectors = np.array([[size + 1, size - 1, i] for i in range(8)])
    norms, centroid_angles = angles.compute_norms_and_angles(vectors, np.eye(3))
    assert angles.select_exact_dtype(norms.max() ** 2) is kind
    vector_columns = {
        "vector": vectors.tolist(),
        "norm": norms,
        "angles": centroid_angles.tolist(),
    }
    rows = pa.table({"vec_id": range(8), "position": range(8)} | vector_columns)
    base_score = 2 * size**2 + 2
    anchor = {
        "anchor_id": 1,
        "first_kin": 1,
        "last_kin": 1,
        "windows": [{"low": 0, "high": base_score + 5}],
    }
    hits = search_tile(
        pa.Table.from_pylist([rows.to_pylist()[1] | anchor]), rows, 3, among_kin=False
    )
    assert (hits["vec_id"].to_pylist(), hits["score"].to_pylist()) == (
        [5, 4, 3],
        [base_score + 5, base_score + 4, base_score + 3],
    )
