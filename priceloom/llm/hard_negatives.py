"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives do.

Vectors are quantized, so scores are exact integers. Each row stores its norm and its angles to a few reference
directions, which bound its score against any anchor. A search returns the top rows within score ranges (*windows*).
An anchor is only sent to the blocks whose upper bound reaches one of its windows, and within a block only the rows
whose own bounds overlap a window are scored. The results are exact.

Rows are sorted by label, direction and id and then split into fixed-size blocks, so a task holds one block and one
batch of anchors regardless of skew in labels or vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from priceloom.functions.formulas import over, all_not_null
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.ranking import with_running_totals
from priceloom.llm import angles
from priceloom.llm.support.cluster import (
    ScratchSpace,
    with_compaction,
    ship_library,
    get_shuffle_partitions,
    stored,
)
from priceloom.storage.scratch import Materializer

_INT64_INFO = np.iinfo(np.int64)
# The score of two vectors cannot overflow a long if the product of their norms is within this limit.
_MAX_NORM_PRODUCT = 2.0**62
# When there are fewer blocks than shuffle partitions, the block size is reduced, down to this minimum.
_MIN_BLOCK_ROWS = 256
_TILE_KEY = ("batch", "block")
_RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining criteria and partitioning settings. The last four settings only affect performance, not the result.

    A negative scores between ``least_percent`` and ``most_percent`` of its positive's score, inclusive.
    The reference ``directions`` are fitted on a sample of at most ``fitted_rows`` rows.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    directions: int = 16
    fitted_rows: int = 2048
    block_rows: int = 8192
    batch_anchors: int = 256


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are only used by ``is_anchor``. Each
    component ``x`` is quantized to ``floor(scale * x)``, and a score is the inner product with the anchor. An anchor's
    positives are the top-scoring other rows with the same label, and each is paired with the top negatives in its
    score range, ranked from 1. Ties are broken by the smaller id. A positive with no negatives, which includes any
    that scores below zero, produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. So are vectors whose
    norms, individually or multiplied together, exceed 2 ** 62. Shorter or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the one with the greatest label and then vector.
    """
    with ScratchSpace(embeddings.sparkSession) as scratch:
        index = AngleIndex.of(
            scratch.keep(_quantize_embeddings(embeddings, is_anchor, config.scale)),
            config,
            scratch.keep,
        )
        positives_expr = "sort_array(collect_list(struct(rank, vec_id AS id, score)))"
        positives_df = index.keep(
            aggregate_by(
                _find_positives(index), ["anchor_id"], positives=positives_expr
            )
        )
        triplets_df = _find_negatives(index, positives_df).join(
            positives_df, "anchor_id"
        )
        return stored(
            derive_columns(triplets_df, positive="positives[int(window)]").selectExpr(
                "anchor_id",
                "positive.id AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "positive.score AS positive_score",
                "score AS negative_score",
            )
        )


@dataclass(frozen=True)
class AngleIndex:
    """Materialized ``rows`` with their norm, angles, position and block, per-block statistics (``outlines``) and anchors.

    Rows with the same label have consecutive positions. Each anchor stores its label's range as ``first_kin`` to ``last_kin``.
    """

    rows: DataFrame
    outlines: DataFrame
    anchors: DataFrame
    size: int
    mining: MiningConfig
    keep: Materializer

    @classmethod
    def of(
        cls, quantized_df: DataFrame, config: MiningConfig, materialize: Materializer
    ) -> "AngleIndex":
        ship_library(quantized_df.sparkSession)
        num_rows = quantized_df.count()
        materialize = with_compaction(materialize, num_rows)
        rows_per_partition = max(
            _MIN_BLOCK_ROWS,
            num_rows // get_shuffle_partitions(quantized_df.sparkSession) + 1,
        )
        config = replace(config, block_rows=min(config.block_rows, rows_per_partition))
        sampled_df = quantized_df.where(
            f"pmod(xxhash64(vec_id), {max(1, num_rows // config.fitted_rows)}) = 0"
        )
        sample = (
            sampled_df.orderBy(xxhash64("vec_id"))
            .limit(config.fitted_rows)
            .select("vector")
            .toArrow()
        )
        directions = angles.fit_centroids(
            angles.to_padded_matrix(sample["vector"]), config.directions
        )

        schema = derive_columns(
            quantized_df, norm="double(NULL)", angles="array(float(NULL))"
        ).schema
        angles_df = derive_columns(
            quantized_df.mapInArrow(partial(_add_norms_and_angles, directions), schema),
            whole="0",
        )
        sort_keys = [
            "label",
            "array_position(angles, array_min(angles))",
            "array_min(angles)",
            "vec_id",
        ]
        numbered_df = with_running_totals(
            angles_df, ["whole"], sort_keys, count="1", anchors="int(is_anchor)"
        )
        positioned_df = numbered_df.selectExpr(
            *("vec_id", "label", "vector", "norm", "angles"),
            "running_count - 1 AS position",
            f"position DIV {config.block_rows} AS block",
            f"if(is_anchor, (running_anchors - 1) DIV {config.batch_anchors}, NULL) AS batch",
        )
        rows_df = materialize(positioned_df)
        label_ranges_df = aggregate_by(
            rows_df, ["label"], first_kin="min(position)", last_kin="max(position)"
        )
        anchors_df = lookup_join(
            rows_df.where("batch IS NOT NULL"), label_ranges_df, ["label"]
        )
        anchors_df = anchors_df.drop("label").withColumnsRenamed(
            {"vec_id": "anchor_id", "block": "home"}
        )
        block_stats_df = aggregate_by(
            rows_df, ["block"], **angles.block_stats_aggregates(len(directions))
        )
        return cls(
            rows_df.drop("label", "batch"),
            materialize(block_stats_df),
            materialize(anchors_df),
            num_rows,
            config,
            materialize,
        )

    def visits(self, queries_df: DataFrame, first_pos: str, last_pos: str) -> DataFrame:
        """Pair each anchor with every ``block`` in the position range whose upper bound reaches one of its ``windows``."""
        blocks_expr = f"explode(sequence({first_pos} DIV {self.mining.block_rows}, {last_pos} DIV {self.mining.block_rows}))"
        pairs_df = lookup_join(
            derive_columns(queries_df, block=blocks_expr), self.outlines, ["block"]
        )
        candidates_df = pairs_df.where(
            f"{angles.block_score_upper_bound()} >= array_min(windows.low)"
        )
        return candidates_df.select(*queries_df.columns, "block")

    def search(self, anchor_blocks_df: DataFrame, k: int, among_kin: bool) -> DataFrame:
        """Return the block's top ``k`` rows for each (anchor, block) pair and each of its windows."""
        anchor_blocks_df = self.keep(anchor_blocks_df)
        block_rows_df = lookup_join(
            self.rows,
            anchor_blocks_df.select(*_TILE_KEY).distinct().toDF(*_TILE_KEY),
            ["block"],
        )
        # Tiles are cheap to shuffle but expensive to score, so Spark must not coalesce them into fewer partitions.
        num_partitions = get_shuffle_partitions(anchor_blocks_df.sparkSession)
        queries, rows = (
            df.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
            for df in (anchor_blocks_df, block_rows_df)
        )
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        return queries.cogroup(rows).applyInArrow(
            lambda left, right: search_tile(left, right, k, among_kin), schema
        )


def search_tile(queries: pa.Table, rows: pa.Table, k: int, among_kin: bool) -> pa.Table:
    """Search one block of rows for one batch of anchors."""
    rows, results = rows.sort_by("vec_id"), []
    ids, positions, norms = (
        rows[name].to_numpy() for name in ("vec_id", "position", "norm")
    )
    exact_dtype = angles.select_exact_dtype(
        queries["norm"].to_numpy().max(initial=0) * norms.max(initial=0)
    )
    vectors = angles.to_padded_matrix(rows["vector"]).astype(exact_dtype)
    row_angles = angles.to_padded_matrix(rows["angles"]).T.copy()
    for anchor in queries.to_pylist():
        is_same_label = (anchor["first_kin"] <= positions) & (
            positions <= anchor["last_kin"]
        )
        is_eligible = (
            (is_same_label == among_kin)
            & (ids != anchor["anchor_id"])
            & (anchor["norm"] * norms <= _MAX_NORM_PRODUCT)
        )
        lower_bounds, upper_bounds = angles.score_bounds(
            anchor["norm"], np.array(anchor["angles"], np.float32), norms, row_angles
        )
        windows = [(window["low"], window["high"]) for window in anchor["windows"]]
        overlaps = np.any(
            [(lower_bounds <= high) & (upper_bounds >= low) for low, high in windows],
            axis=0,
        )

        candidates = np.flatnonzero(is_eligible & overlaps)
        candidate_vectors = (
            vectors
            if len(candidates) == len(vectors)
            else vectors.take(candidates, axis=0)
        )
        scores = angles.inner(
            candidate_vectors, np.array(anchor["vector"], exact_dtype)
        ).astype(np.int64)
        for window_idx, (low, high) in enumerate(windows):
            in_window = np.flatnonzero((low <= scores) & (scores <= high))
            top_k = in_window[_top_k_indices(scores[in_window], k)]
            results += [
                (anchor["anchor_id"], window_idx, ids[candidates[i]], scores[i])
                for i in top_k
            ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T),
        names=_RESULT_COLUMNS,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lower index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else _INT64_INFO.min
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    # The norm check also filters out vectors with a null or non-finite component.
    norm = f"sqrt(aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2)))"
    valid_df = embeddings.where(
        f"{all_not_null('vec_id', 'label')} AND {norm} <= {_MAX_NORM_PRODUCT}D"
    )
    vector = expr(f"transform(embedding, x -> floor({scale} * double(x)))")
    row = struct(
        "label",
        vector.alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    deduplicated_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(row).alias("chosen")
    )
    return deduplicated_df.select("vec_id", "chosen.*")


def _add_norms_and_angles(
    directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        norms, row_angles = angles.compute_norms_and_angles(
            angles.to_padded_matrix(batch["vector"]), directions
        )
        angle_lists = pa.FixedSizeListArray.from_arrays(
            row_angles.ravel(), len(directions)
        ).cast(pa.list_(pa.float32()))
        yield batch.append_column("norm", pa.array(norms)).append_column(
            "angles", angle_lists
        )


def _top_k_per_window(results_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per anchor and window. Spark applies the limit within each task before the shuffle."""
    rank_expr = f"row_number() {over(['anchor_id', 'window'], 'score DESC, vec_id')}"
    return derive_columns(results_df, rank=rank_expr).where(f"rank <= {k}")


def _find_positives(index: AngleIndex) -> DataFrame:
    """Search each anchor's own block first, then use the k-th best score to prune the other blocks of its label."""
    k = index.mining.positives

    def with_score_window(anchors_df: DataFrame, min_score: str) -> DataFrame:
        return derive_columns(
            anchors_df,
            windows=f"array(struct(coalesce({min_score}, {_INT64_INFO.min}L) AS low, {_INT64_INFO.max}L AS high))",
        )

    local_queries_df = derive_columns(
        with_score_window(index.anchors, "NULL"), block="home"
    )
    local_hits_df = index.keep(index.search(local_queries_df, k, among_kin=True))
    thresholds_df = aggregate_by(
        local_hits_df, ["anchor_id"], bar=f"if(count(*) = {k}, min(score), NULL)"
    )
    anchor_blocks_df = index.visits(
        with_score_window(
            index.anchors.join(thresholds_df, "anchor_id", "left"), "bar"
        ),
        "first_kin",
        "last_kin",
    )
    return _top_k_per_window(
        local_hits_df.union(
            index.search(anchor_blocks_df.where("block <> home"), k, among_kin=True)
        ),
        k,
    )


def _find_negatives(index: AngleIndex, positives_df: DataFrame) -> DataFrame:
    """Find the top negatives in window ``i`` for each positive ``i``. Positives scoring below zero sort last and get no window."""
    config = index.mining
    score = "CAST(p.score AS DECIMAL(19, 0))"
    low = f"({config.least_percent} * {score} + 99) DIV 100"
    high = f"{config.most_percent} * {score} DIV 100"
    windows_expr = f"transform(filter(positives, p -> p.score >= 0), p -> struct({low} AS low, {high} AS high))"
    queries_df = index.anchors.join(
        positives_df.selectExpr("anchor_id", f"{windows_expr} AS windows"), "anchor_id"
    )
    anchor_blocks_df = index.visits(queries_df, "0", str(index.size))
    return _top_k_per_window(
        index.search(anchor_blocks_df, config.negatives, among_kin=False),
        config.negatives,
    )
