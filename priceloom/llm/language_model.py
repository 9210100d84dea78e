"""Score texts with a causal self-attention model trained on the corpus with Spark.

Training is a single epoch, split into phases that double in size. Each phase's documents are hash-partitioned across
replicas by id, each replica runs Adam independently, and Spark averages the parameters (McMahan et al., 2017). The
model therefore depends only on the input rows, not on their order or partitioning. The network predicts a token's
frequency class, and corpus counts give the token's probability within that class (Goodman, 2001), so probabilities
sum to one without a softmax over the whole vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.llm.attention import Adam, Architecture, Network
from priceloom.llm.support.cluster import (
    Materializer,
    ScratchSpace,
    get_shuffle_partitions,
    stored,
)
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    owners,
    pack_sequences,
    range_indexes,
    unpack_sequences,
)
from priceloom.llm.support.subwords import Encoder

_WINDOWS_PER_BATCH = 128
_PHASES_PER_SUBSAMPLE = 3
_CELLS_SCHEMA = "cell long, value double, tokens long"
# Additive smoothing, so that tokens unseen in training have a nonzero probability.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training schedule: phases double in size while the learning rate decays from ``rate`` to ``last_rate``.

    Each replica trains on up to about ``replica_tokens`` tokens. A large corpus gets more than ``phases`` phases,
    so that the first has a single replica and averaged replicas always start from a trained network.
    If ``phases`` is 0, tokens are counted but the network is not trained.
    """

    phases: int = 4
    rate: float = 0.02
    last_rate: float = 0.004
    replica_tokens: int = 2_000_000

    def schedule(self, num_tokens: float) -> list[tuple[int, float]]:
        """Return the replica count and learning rate of each phase for a corpus of ``num_tokens`` tokens."""
        if not (self.phases and num_tokens):
            return []
        num_phases = max(
            self.phases, math.ceil(num_tokens / self.replica_tokens).bit_length()
        )
        initial_replicas = num_tokens / self.replica_tokens / (2**num_phases - 1)
        learning_rates = np.geomspace(self.rate, self.last_rate, num_phases).tolist()
        return [
            (math.ceil(initial_replicas * 2**phase), learning_rate)
            for phase, learning_rate in enumerate(learning_rates)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters and lookup tables indexed by token id.

    ``embedding_of`` holds each token's embedding index, ``class_of`` its frequency class, and ``log_share`` its
    log probability within that class.
    """

    architecture: Architecture
    parameters: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    end_id: int
    dtype: np.dtype

    @classmethod
    def untrained(
        cls, counts: np.ndarray, encoder: Encoder, architecture: Architecture
    ) -> "LanguageModel":
        """Initialize a model that predicts the smoothed unigram distribution regardless of context."""
        smoothed_counts = counts + _SMOOTHING
        sorted_ids = np.argsort(-counts, kind="stable")
        ranks = np.argsort(sorted_ids)
        # Frequent tokens get dedicated embeddings, and the rest share the last quarter of the embedding table.
        num_shared = max(1, architecture.inputs // 4)
        num_dedicated = architecture.inputs - num_shared
        embedding_of = np.where(
            ranks < num_dedicated, ranks, num_dedicated + ranks % num_shared
        ).astype(np.min_scalar_type(num_dedicated + num_shared))

        class_of = _assign_frequency_classes(
            smoothed_counts[sorted_ids], architecture.classes
        )[ranks]
        class_of = class_of.astype(np.min_scalar_type(architecture.classes))
        class_totals = np.bincount(class_of, smoothed_counts, architecture.classes)
        parameters = architecture.initial_parameters(
            np.log(class_totals / class_totals.sum())
        )
        log_share = np.log(smoothed_counts / class_totals[class_of])
        return cls(
            architecture,
            parameters,
            embedding_of,
            class_of,
            log_share,
            encoder.end_id,
            encoder.dtype,
        )

    @classmethod
    def train(
        cls,
        encoded_df: DataFrame,
        encoder: Encoder,
        architecture: Architecture = Architecture(),
        training: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        """Train on every token of a materialized :func:`encode_documents` result. Empty input gives a uniform model."""
        partial_counts_df = encoded_df.select("ids").mapInArrow(
            partial(_count_tokens, encoder.vocabulary_size, encoder.dtype),
            _CELLS_SCHEMA,
        )
        counts = _collect_vector(
            partial_counts_df, "sum(value)", np.zeros(encoder.vocabulary_size)
        )
        model = cls.untrained(counts, encoder, architecture)

        spark = encoded_df.sparkSession
        schedule = training.schedule(counts.sum())
        with ScratchSpace(spark) as scratch:
            for phase_df, (num_replicas, learning_rate) in zip(
                _split_into_phases(encoded_df, len(schedule), scratch.keep),
                schedule,
                strict=True,
            ):
                num_partitions = min(num_replicas, get_shuffle_partitions(spark))
                assigned_df = phase_df.selectExpr(
                    "doc_id",
                    "ids",
                    f"pmod(xxhash64(doc_id, 'replica'), {num_replicas}) AS replica",
                )
                partitioned_df = derive_columns(
                    assigned_df, task=f"int(replica % {num_partitions})"
                ).repartitionById(num_partitions, "task")
                train_fn = _make_replica_trainer(
                    spark.sparkContext.broadcast(model), learning_rate
                )
                replica_parameters_df = partitioned_df.groupBy(
                    "task", "replica"
                ).applyInArrow(train_fn, _CELLS_SCHEMA)
                averaged_parameters = _collect_vector(
                    replica_parameters_df,
                    "sum(value * tokens) / sum(tokens)",
                    model.parameters,
                )
                model = replace(model, parameters=averaged_parameters)
        return model

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_subwords`` and ``score`` (the log10 probability of all token ids) for each row."""
        score_fn = partial(
            _score_batches, encoded_df.sparkSession.sparkContext.broadcast(self)
        )
        return encoded_df.select("doc_id", "ids").mapInArrow(
            score_fn, "doc_id long, n_subwords long, score double"
        )

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, given the preceding tokens in its window."""
        network = Network(self.architecture, self.parameters)
        inputs, targets, target_mask = self.windows(ids, bounds)
        return network.log_probabilities(inputs, targets)[
            target_mask
        ] + self.log_share.take(ids)

    def windows(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs, target classes and a target mask for sliding windows in which each token is a target once.

        Windows never cross text boundaries. Positions before the start of a text are padded with the end id.
        """
        context = self.architecture.context
        stride = self.architecture.stride
        lengths = np.diff(bounds)
        windows_per_text = -(-lengths // stride)
        text_indices = owners(lengths_to_bounds(windows_per_text))
        offsets = (
            range_indexes(np.zeros_like(windows_per_text), windows_per_text) * stride
        )
        padded_bounds = lengths_to_bounds(
            windows_per_text * stride + context - stride + 1
        )
        left_padding = np.full_like(lengths, context - stride + 1)
        segment_lengths = np.stack(
            [left_padding, lengths, windows_per_text * stride - lengths], axis=1
        )
        padded = np.full(padded_bounds[-1], self.end_id, ids.dtype)
        padded[
            np.tile([False, True, False], len(lengths)).repeat(segment_lengths.ravel())
        ] = ids
        starts = padded_bounds[text_indices] + offsets
        inputs = sliding_window_view(self.embedding_of.take(padded), context)[starts]
        targets = sliding_window_view(self.class_of.take(padded), stride)[
            starts + context - stride + 1
        ]
        return (
            inputs,
            targets,
            np.arange(stride) < (lengths[text_indices] - offsets)[:, None],
        )


def encode_documents(
    documents: DataFrame, encoder: Encoder, *columns: str
) -> DataFrame:
    """Tokenize each text after ASCII lowercasing, returning ``doc_id``, ``columns`` and the packed token ``ids``."""
    broadcast_encoder = encoder.broadcast(documents.sparkSession)
    texts_df = texts(documents, *columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            ids = pack_sequences(
                *broadcast_encoder.value.encode(pc.ascii_lower(block["text"]))
            )
            yield block.drop_columns("text").append_column("ids", ids)

    return texts_df.mapInArrow(
        encode, texts_df.drop("text").withColumn("ids", lit(b"")).schema
    )


def score_documents(
    documents: DataFrame,
    training_filter: Column,
    encoder: Encoder,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents matching ``training_filter`` and score all documents, encoding each only once.

    Returns one row per ``doc_id`` with ``n_subwords`` and ``score``, the log10 probability of the text and its end
    token. An empty text consists of just the end token. Rows that share an id are all used in training, and their
    scores are summed.
    """
    flagged_df = documents.select("doc_id", "text", training_filter.alias("teaches"))
    with ScratchSpace(documents.sparkSession) as scratch:
        encoded_df = scratch.keep(encode_documents(flagged_df, encoder, "teaches"))
        model = LanguageModel.train(
            encoded_df.where("teaches"), encoder, architecture, training
        )
        return stored(
            aggregate_by(
                model.score(encoded_df),
                ["doc_id"],
                n_subwords="sum(n_subwords)",
                score="sum(score)",
            )
        )


def _split_into_phases(
    encoded_df: DataFrame, num_phases: int, materialize: Materializer
) -> list[DataFrame]:
    """Split the documents into one DataFrame per phase by a hash of their ids.

    The small early phases read from progressively smaller materialized subsamples, which avoids a full scan per phase.
    """
    phase_dfs = []
    remaining_df = encoded_df.selectExpr(
        "doc_id", "ids", f"pmod(xxhash64(doc_id), {2**num_phases - 1}) + 1 AS lot"
    )
    for phase in reversed(range(num_phases)):
        phase_dfs.append(remaining_df.where(f"shiftright(lot, {phase}) = 1"))
        if (
            len(phase_dfs) % _PHASES_PER_SUBSAMPLE == 0
            and phase >= _PHASES_PER_SUBSAMPLE
        ):
            remaining_df = materialize(remaining_df.where(f"lot < {2**phase}"))
    return phase_dfs[::-1]


def _assign_frequency_classes(
    sorted_counts: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin descending counts into non-empty contiguous classes, each with about an equal share of the remaining mass."""
    cumulative, ends = np.cumsum(sorted_counts), [0]
    for remaining_classes in range(num_classes, 1, -1):
        assigned_mass = cumulative[ends[-1] - 1] if ends[-1] else 0
        end = np.searchsorted(
            cumulative,
            assigned_mass + (cumulative[-1] - assigned_mass) / remaining_classes,
        )
        ends.append(
            int(np.clip(end, ends[-1] + 1, len(sorted_counts) - remaining_classes + 1))
        )
    return owners(np.array([*ends, len(sorted_counts)]))


def _cells(vector: np.ndarray, num_tokens: int) -> pa.RecordBatch:
    """Convert a vector to one row per element, so that Spark can aggregate vectors across any number of tasks."""
    size = len(vector)
    return pa.record_batch(
        {
            "cell": np.arange(size),
            "value": vector.astype(float),
            "tokens": np.full(size, num_tokens),
        }
    )


def _collect_vector(
    cells_df: DataFrame, agg_expr: str, defaults: np.ndarray
) -> np.ndarray:
    aggregated = aggregate_by(cells_df, ["cell"], value=agg_expr).toArrow()
    vector = defaults.copy()
    vector[aggregated["cell"].to_numpy()] = aggregated["value"].to_numpy()
    return vector


def _count_tokens(
    vocabulary_size: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary_size, np.int64)
    for block in iter_blocks(batches, "ids"):
        counts += np.bincount(
            unpack_sequences(block["ids"], dtype)[0], minlength=vocabulary_size
        )
    yield _cells(counts, counts.sum()).filter(counts > 0)


def _make_replica_trainer(
    shared: Broadcast[LanguageModel], learning_rate: float
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that trains one replica for one epoch, in an order determined by its document ids and texts."""

    def train_replica(documents: pa.Table) -> pa.Table:
        model = shared.value
        sorted_documents = documents.sort_by(
            [("doc_id", "ascending"), ("ids", "ascending")]
        )
        parameters = model.parameters.copy()
        network = Network(model.architecture, parameters)
        optimizer = Adam(parameters)
        inputs, targets, target_mask = model.windows(
            *unpack_sequences(sorted_documents["ids"], model.dtype)
        )
        shuffled_indices = np.random.default_rng(0).permutation(len(inputs))
        for batch_indices in np.array_split(
            shuffled_indices, math.ceil(len(inputs) / _WINDOWS_PER_BATCH)
        ):
            optimizer.step(
                network.gradient(
                    *(
                        array.take(batch_indices, axis=0)
                        for array in (inputs, targets, target_mask)
                    )
                ),
                learning_rate,
            )
        return pa.table(_cells(parameters, int(target_mask.sum())))

    return train_replica


def _score_batches(
    shared: Broadcast[LanguageModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "ids"):
        ids, bounds = unpack_sequences(block["ids"], shared.value.dtype)
        scores = np.add.reduceat(
            shared.value.log_probabilities(ids, bounds), bounds[:-1]
        ) / math.log(10)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_subwords": np.diff(bounds), "score": scores}
        )
