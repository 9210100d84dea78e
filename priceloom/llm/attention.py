"""Forward and backward passes of a small causal self-attention network over batches of token windows.

A window holds ``context`` input tokens. Only the last ``stride`` positions are predicted; the earlier ones serve
as context. The network has one masked attention block and one feed-forward layer, each with a residual
connection, followed by a softmax over token classes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

# Softmax is stable without max subtraction if its denominator is in this range. Otherwise its terms are clipped to it.
_LEAST_ODDS = math.exp(-30)
_MOST_ODDS = math.exp(30)
# Micro-batch sizes. Scoring uses fewer buffers than training, so more windows fit in the CPU cache.
_LEARNING_GROUP, _SCORING_GROUP = 32, 64
# Scoring saves no activations for a backward pass, so these arrays reuse buffers that are no longer needed.
_SCORING_BUFFER_ALIASES = {
    "gathered": "probes",
    "sums": "out",
    "mixed": "in",
    "hidden": "attention",
    "final": "probes",
    "odds": "attention",
}
_CACHE_LINE_BYTES = 64
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. ``inputs`` is the number of embeddings and ``classes`` is the number of outputs."""

    context: int = 32
    stride: int = 24
    width: int = 16
    hidden: int = 32
    inputs: int = 2048
    classes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or self.width % 2:
            raise ValueError(
                "the stride must be positive and no longer than the context, and the width even"
            )

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        projection_shape = (self.width, self.width)
        return {
            "embedding": (self.inputs, self.width),
            "query": projection_shape,
            "key": projection_shape,
            "value": projection_shape,
            "distance_bias": (self.context,),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "output": (self.width, self.classes),
            "output_bias": (self.classes,),
        }

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter or gradient vector into named, reshaped views."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        return {
            name: part.reshape(self.shapes[name])
            for name, part in zip(self.shapes, np.split(flat, ends[:-1]))
        }

    def initial_parameters(
        self, class_log_priors: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Initialise parameters so that attention favours nearby tokens and predictions equal the class priors."""
        size = sum(math.prod(shape) for shape in self.shapes.values())
        flat = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        params = self.views(flat)
        params["distance_bias"][:] = -np.log1p(np.arange(self.context))
        params["output"][:] = 0
        params["output_bias"][:] = class_log_priors
        return flat


class _ActivationBuffers:
    """Preallocated activations for one micro-batch, laid out per window or with one row per predicted position.

    The backward pass overwrites activations with gradients once they are no longer needed.
    """

    def __init__(
        self, shape: Architecture, count: int, get_buffer: Callable[[str], np.ndarray]
    ):
        def get_tensor(name: str, *dims: int) -> np.ndarray:
            return get_buffer(name)[: math.prod(dims)].reshape(dims)

        def get_matrix(name: str, n_columns: int) -> np.ndarray:
            return get_tensor(name, count * shape.stride, n_columns)

        self.windows, self.spare_windows = (
            get_tensor(name, count, shape.context, shape.width)
            for name in ("in", "out")
        )
        self.columns = self.spare_windows.reshape(count, shape.width, shape.context)
        self.current = get_matrix("current", shape.width)
        self.probes = get_matrix("probes", shape.width)
        self.attention = get_matrix("attention", shape.context)
        self.sums = get_matrix("sums", shape.width)
        self.gathered = get_matrix("gathered", shape.width)
        self.mixed = get_matrix("mixed", shape.width)
        self.hidden = get_matrix("hidden", shape.hidden)
        self.final = get_matrix("final", shape.width)
        self.odds = get_matrix("odds", shape.classes)
        self.spare = get_matrix("spare", shape.width)
        self.scores = get_matrix("scores", shape.context)
        self.spare_scores = get_matrix("hidden", shape.context)
        self.totals, self.first_cells = get_matrix("totals", 1).ravel(), np.arange(
            0, self.odds.size, shape.classes
        )
        self._per_window = (count, shape.stride, -1)

    def by_window(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(self._per_window)


class _PreparedWeights:
    """Weights precomputed once per batch in the form used by the matrix multiplications.

    Exponents are scaled to base 2 if ``binary`` is set. NumPy vectorises ``exp2`` only with AVX-512, whereas ``exp``
    also supports AVX2. The ``back`` matrices are stored as contiguous transposes for speed.
    """

    def __init__(
        self, parts: dict[str, np.ndarray], distances: np.ndarray, binary: bool = False
    ):
        self.exp, self.scale = (np.exp2, 1 / math.log(2)) if binary else (np.exp, 1.0)
        query_key = parts["query"] @ parts["key"].T
        self.probe, self.output = query_key * self.scale, parts["output"] * self.scale
        self.mask = np.exp(parts["distance_bias"])[distances] * (distances >= 0)
        self.priors = np.exp(parts["output_bias"])
        matrices = {"probe": query_key, "output": parts["output"] * self.priors}
        matrices |= {name: parts[name] for name in ("value", "expand", "contract")}
        self.back = {name: matrix.T.copy() for name, matrix in matrices.items()}

    def clipped_exp(self, values: np.ndarray, out: np.ndarray) -> np.ndarray:
        lower, upper = (
            math.log(limit) * self.scale for limit in (_LEAST_ODDS, _MOST_ODDS)
        )
        return self.exp(values.clip(lower, upper, out=out), out=out)


class Network:
    """Self-attention network backed by a flat parameter vector, which may be updated in place.

    Each batch is processed in micro-batches whose activations fit in the CPU cache, reusing the same buffers.
    The key projection is fused into the query projection, the value projection is applied after attention,
    and both softmaxes are normalised on the lower-dimensional side of the adjacent matrix multiplication.
    """

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self._shape = architecture
        self._parts = architecture.views(parameters)
        self._gradient = _aligned_zeros(parameters.shape, parameters.dtype)
        self._grads = architecture.views(self._gradient)
        self._pairs = np.arange(architecture.inputs * architecture.width // 2).reshape(
            architecture.inputs, -1
        )
        positions = np.arange(architecture.context)
        self._distances = positions[-architecture.stride :, None] - positions
        self._mask_gradient = np.zeros(self._distances.size, parameters.dtype)
        max_dim = max(architecture.context, architecture.hidden, architecture.classes)
        buffer_size = _SCORING_GROUP * max(
            architecture.stride * max_dim, architecture.context * architecture.width
        )
        get_buffer = cache(lambda _: _aligned_zeros((buffer_size,), parameters.dtype))

        def get_aliased_buffer(name: str) -> np.ndarray:
            return get_buffer(_SCORING_BUFFER_ALIASES.get(name, name))

        self._learning_group = cache(
            lambda count: _ActivationBuffers(architecture, count, get_buffer)
        )
        self._scoring_group = cache(
            lambda count: _ActivationBuffers(architecture, count, get_aliased_buffer)
        )

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target class, given the inputs up to its position."""
        weights = _PreparedWeights(self._parts, self._distances)
        probs = np.empty(targets.shape, self._gradient.dtype)
        for micro_batch in _group_slices(len(inputs), _SCORING_GROUP):
            buffers = self._forward(weights, self._scoring_group, inputs[micro_batch])
            target_odds = buffers.odds.take(
                buffers.first_cells + targets[micro_batch].ravel()
            )
            np.divide(
                np.maximum(target_odds, _LEAST_ODDS),
                buffers.totals,
                out=probs[micro_batch].ravel(),
            )
        return np.log(probs) + self._parts["output_bias"].take(targets)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy where ``loss_mask`` is true. The next call overwrites it."""
        # Training amplifies rounding differences, so changing the exponent base changes the trained model.
        params = self._parts
        grads = self._grads
        weights = _PreparedWeights(self._parts, self._distances, binary=True)
        loss_weights = loss_mask.astype(self._gradient.dtype) / int(
            np.count_nonzero(loss_mask)
        )
        self._gradient.fill(0)
        self._mask_gradient.fill(0)
        for micro_batch in _group_slices(len(inputs), _LEARNING_GROUP):
            buffers = self._forward(weights, self._learning_group, inputs[micro_batch])
            self._through_softmax(
                weights,
                buffers,
                targets[micro_batch].ravel(),
                loss_weights[micro_batch].ravel(),
            )
            self._through_feed_forward(weights, buffers)
            self._through_attention(weights, buffers)
            self._through_embedding(buffers, inputs[micro_batch])
        grads["distance_bias"][:] = np.bincount(
            np.abs(self._distances).ravel(), self._mask_gradient
        )
        grads["output"] *= weights.priors
        grads["output_bias"] *= weights.priors
        # At this point grads["query"] holds the gradient of the fused query-key matrix.
        grads["query"][:], grads["key"][:] = (
            grads["query"] @ params["key"],
            grads["query"].T @ params["query"],
        )
        return self._gradient

    def _forward(
        self,
        weights: _PreparedWeights,
        get_buffers: Callable[[int], _ActivationBuffers],
        inputs: np.ndarray,
    ) -> _ActivationBuffers:
        buffers = get_buffers(len(inputs))
        with np.errstate(all="ignore"):
            self._activate(weights, buffers, inputs, weights.exp)
        if not (
            _in_stable_range(buffers.sums[:, 0]) and _in_stable_range(buffers.totals)
        ):
            self._activate(weights, buffers, inputs, weights.clipped_exp)
        return buffers

    def _activate(
        self,
        weights: _PreparedWeights,
        buffers: _ActivationBuffers,
        inputs: np.ndarray,
        exp: Callable[..., np.ndarray],
    ) -> None:
        params = self._parts
        params["embedding"].take(inputs, axis=0, out=buffers.windows, mode="clip")
        buffers.by_window(buffers.current)[:] = buffers.windows[
            :, -self._shape.stride :
        ]
        buffers.columns[:] = buffers.windows.mT
        np.matmul(buffers.current, weights.probe, out=buffers.probes)

        attention = np.matmul(
            buffers.by_window(buffers.probes),
            buffers.columns,
            out=buffers.by_window(buffers.attention),
        )
        exp(attention, out=attention)
        attention *= weights.mask
        np.matmul(attention, buffers.windows, out=buffers.by_window(buffers.gathered))
        buffers.gathered /= _row_sums(buffers.attention, out=buffers.sums)
        np.matmul(buffers.gathered, params["value"], out=buffers.mixed)
        buffers.mixed += buffers.current

        _relu_inplace(np.matmul(buffers.mixed, params["expand"], out=buffers.hidden))
        np.matmul(buffers.hidden, params["contract"], out=buffers.final)
        buffers.final += buffers.mixed
        exp(
            np.matmul(buffers.final, weights.output, out=buffers.odds), out=buffers.odds
        )
        np.matmul(buffers.odds, weights.priors, out=buffers.totals)

    def _through_softmax(
        self,
        weights: _PreparedWeights,
        buffers: _ActivationBuffers,
        targets: np.ndarray,
        loss_weights: np.ndarray,
    ) -> None:
        """Backpropagate through the output softmax.

        Each ``_through`` method accumulates its layer's gradients and overwrites the layer's input with its gradient.
        """
        errors, totals = buffers.odds, buffers.totals
        errors.ravel()[buffers.first_cells + targets] -= totals / weights.priors.take(
            targets
        )
        scales = loss_weights / totals
        buffers.spare[:] = scales[:, None]
        buffers.final *= buffers.spare
        self._grads["output"] += buffers.final.T @ errors
        self._grads["output_bias"] += scales @ errors
        np.matmul(errors, weights.back["output"], out=buffers.final)
        buffers.final *= buffers.spare

    def _through_feed_forward(
        self, weights: _PreparedWeights, buffers: _ActivationBuffers
    ) -> None:
        self._grads["contract"] += (buffers.final.T @ buffers.hidden).T
        relu_mask = buffers.hidden > 0
        np.matmul(buffers.final, weights.back["contract"], out=buffers.hidden)
        buffers.hidden *= relu_mask.view(np.uint8)
        self._grads["expand"] += buffers.mixed.T @ buffers.hidden
        np.matmul(buffers.hidden, weights.back["expand"], out=buffers.mixed)
        buffers.mixed += buffers.final

    def _through_attention(
        self, weights: _PreparedWeights, buffers: _ActivationBuffers
    ) -> None:
        architecture, grads = self._shape, self._grads
        grads["value"] += buffers.gathered.T @ buffers.mixed
        grad_context = np.matmul(
            buffers.mixed, weights.back["value"], out=buffers.final
        )
        grad_context /= buffers.sums
        grad_scores = np.matmul(
            buffers.by_window(grad_context),
            buffers.columns,
            out=buffers.by_window(buffers.scores),
        )
        buffers.gathered *= grad_context
        buffers.scores -= _row_sums(buffers.gathered, out=buffers.spare_scores)
        buffers.scores *= buffers.attention
        self._mask_gradient += _aligned_full(
            (len(grad_scores),), 1, grad_scores.dtype
        ) @ grad_scores.reshape(len(grad_scores), -1)

        grad_queries = np.matmul(
            grad_scores, buffers.windows, out=buffers.by_window(buffers.spare)
        ).reshape(buffers.spare.shape)
        grads["query"] += buffers.current.T @ grad_queries
        buffers.mixed += np.matmul(
            grad_queries, weights.back["probe"], out=buffers.current
        )
        np.matmul(
            buffers.by_window(buffers.attention).mT,
            buffers.by_window(grad_context),
            out=buffers.windows,
        )
        buffers.probes *= 1 / weights.scale
        buffers.windows += np.matmul(
            grad_scores.mT, buffers.by_window(buffers.probes), out=buffers.spare_windows
        )
        buffers.windows[:, -architecture.stride :] += buffers.by_window(buffers.mixed)

    def _through_embedding(
        self, buffers: _ActivationBuffers, inputs: np.ndarray
    ) -> None:
        # Scatter-add has a per-element cost, so view adjacent floats as one complex number to halve the count.
        complex_dtype = np.promote_types(buffers.windows.dtype, np.complex64)
        grad_embedding = self._grads["embedding"].view(complex_dtype).ravel()
        indices = self._pairs.take(inputs, axis=0).ravel()
        np.add.at(grad_embedding, indices, buffers.windows.view(complex_dtype).ravel())


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean, self._square, self._change = (
            _aligned_zeros(parameters.shape, parameters.dtype) for _ in range(3)
        )
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # The epsilon stops the moments of zero-gradient parameters from decaying into slow subnormal floats.
        update = np.add(gradient, 1e-15, out=self._change)
        self._mean *= _MEAN_DECAY
        self._mean += update
        self._square *= _SQUARE_DECAY
        self._square += np.square(update, out=update)

        # Both moments are stored as decayed sums. Dividing by these total weights gives bias-corrected averages.
        mean_weight, square_weight = (
            (1 - decay**self._steps) / (1 - decay)
            for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        np.sqrt(self._square, out=update)
        update += 1e-8 * math.sqrt(square_weight)
        np.divide(self._mean, update, out=update)
        update *= learning_rate * math.sqrt(square_weight) / mean_weight
        self._parameters -= update


def _group_slices(n_windows: int, group_size: int) -> Iterator[slice]:
    return (
        slice(start, start + group_size) for start in range(0, n_windows, group_size)
    )


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros. NumPy does not guarantee this, so vector loads could straddle two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


@cache
def _aligned_full(shape: tuple[int, ...], value: int, dtype: np.dtype) -> np.ndarray:
    values = _aligned_zeros(shape, dtype)
    values.fill(value)
    return values


def _in_stable_range(totals: np.ndarray) -> bool:
    return _LEAST_ODDS <= totals.min() and totals.max() <= _MOST_ODDS


def _relu_inplace(values: np.ndarray) -> None:
    """Apply ReLU in place. Uses an array of zeros because NumPy does not vectorise ``maximum`` with a scalar."""
    np.maximum(values, _aligned_full(values.shape, 0, values.dtype), out=values)


def _row_sums(matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write each row's sum to every column of ``out``.

    For short rows, multiplying by a matrix of ones is faster than summing and broadcasting.
    """
    return np.matmul(
        matrix, _aligned_full((matrix.shape[1], out.shape[1]), 1, matrix.dtype), out=out
    )
