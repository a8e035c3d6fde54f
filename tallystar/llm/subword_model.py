"""A class-based language model over subword ids, trained on a full table.

A subword's probability is the probability of its class, predicted by the attention network from the preceding
subwords, times its relative corpus frequency within that class. Training runs for one epoch with model averaging: in
each round, every task trains a replica on its own partition, and the replicas are then averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallystar.llm.attention import Adam, Attention, ModelShape, initial_parameters
from tallystar.llm.bpe import BytePairCodec
from tallystar.llm.tasks import share, tree_sum_vectors

SMOOTHING = 0.1
# (fraction of texts, learning rate) for each round. Rounds with a high learning rate are kept short because
# replicas that have diverged do not average well.
TRAINING_SCHEDULE = ((0.0625, 0.02), (0.1875, 0.02), (0.25, 0.01), (0.5, 0.002))
BATCH_WINDOWS = 256
# Fraction of each scoring window that overlaps the previous window to provide context.
OVERLAP = 0.25

# Replica updates are summed as fixed-point integers so that the result does not depend on aggregation order.
_FIXED_POINT_SCALE = 2**20


class SubwordModel(NamedTuple):
    """Network parameters, plus each token's ``embedding`` index, class (``group``) and within-class log probability.

    The last id, one past the codec's vocabulary, is the end-of-sequence (EOS) token that terminates every text.
    """

    shape: ModelShape
    parameters: np.ndarray
    embedding: np.ndarray
    group: np.ndarray
    log_share: np.ndarray

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of every token in a batch of texts.

        Each sliding window scores the positions after its overlap with the previous one, and a text's first window also
        scores the leading positions. Tokens past the end of a text do not affect it, because attention is causal.
        """
        context = self.shape.context
        lengths = np.diff(offsets)
        overlap = max(int(context * OVERLAP), 1)
        stride = context - overlap
        inputs, targets = (
            np.lib.stride_tricks.sliding_window_view(
                np.pad(values, (0, context)), context
            )
            for values in self.inputs_and_targets(ids)
        )
        network = Attention(self.parameters, self.shape)
        log_probs = self.log_share.take(ids)

        def score_windows(
            starts: np.ndarray, ends: np.ndarray, start_pos: int, end_pos: int
        ) -> None:
            for batch_start in range(0, len(starts), BATCH_WINDOWS):
                batch = slice(batch_start, batch_start + BATCH_WINDOWS)
                class_log_probs = network.log_probabilities(
                    inputs[starts[batch]], targets[starts[batch], start_pos:]
                )
                positions = starts[batch, None] + np.arange(start_pos, end_pos)
                in_bounds = positions < ends[batch, None]
                log_probs[positions[in_bounds]] += class_log_probs[
                    :, : end_pos - start_pos
                ][in_bounds]

        window_counts = np.maximum(-(-(lengths - overlap) // stride), 0)
        text_indices = parent_indices(lengths_to_offsets(window_counts))
        score_windows(offsets[:-1], offsets[1:], 0, overlap)
        score_windows(
            offsets[text_indices] + concat_ranges(0, window_counts) * stride,
            offsets[text_indices + 1],
            overlap,
            context,
        )
        return log_probs

    def inputs_and_targets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return shifted inputs and target classes for next-token prediction. A text's first input is EOS."""
        return np.roll(self.embedding.take(ids), 1), self.group.take(ids)


def pack_ids(ids: np.ndarray, offsets: np.ndarray, eos_id: int) -> pa.Array:
    """Serialize each text's token ids to bytes, using the smallest integer type that can hold ``eos_id``."""
    return to_binary_array(ids.astype(np.min_scalar_type(eos_id)), offsets).cast(
        pa.binary()
    )


def unpack_ids(packed: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), dtype = get_bytes_and_offsets(packed), np.min_scalar_type(eos_id)
    return data.view(dtype).astype(np.intp), offsets // dtype.itemsize


def train_subword_model(
    packed: DataFrame, codec: BytePairCodec, shape: ModelShape, seed: int
) -> SubwordModel:
    """Train on a materialized column of packed ids. Results depend on partitioning, as each task trains a replica."""
    eos_id = codec.size

    def count_tokens(chunks: Iterator[pa.Array]) -> np.ndarray:
        counts = (
            np.bincount(unpack_ids(chunk, eos_id)[0], minlength=eos_id + 1)
            for chunk in chunks
        )
        return sum(counts, np.zeros(eos_id + 1, np.int64))

    model = _initialize_model(
        tree_sum_vectors(packed, count_tokens, eos_id + 1), codec, shape, seed
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "*"), F.lit(2**20)) / 2**20
    cumulative_fraction = 0.0
    for fraction, learning_rate in TRAINING_SCHEDULE:
        model = _train_round(
            model,
            packed.filter(F.floor((sample_key - cumulative_fraction) / fraction) == 0),
            learning_rate,
            seed,
        )
        cumulative_fraction += fraction
    return model


def _initialize_model(
    counts: np.ndarray, codec: BytePairCodec, shape: ModelShape, seed: int
) -> SubwordModel:
    """Initialize the model from token counts, giving frequent subwords dedicated embeddings and smaller classes.

    Classes are bins of equal total square-root frequency, with word-initial subwords ordered before the rest.
    """
    smoothed_counts = counts + SMOOTHING
    starts_word = np.append(pc.starts_with(codec.spellings, " "), True)
    order = np.lexsort((-counts, ~starts_word))
    sqrt_counts = np.sqrt(counts[order])
    class_ids, rank = np.empty((2, len(counts)), np.int32)
    class_ids[order] = (
        (np.cumsum(sqrt_counts) - sqrt_counts)
        * shape.classes
        // (sqrt_counts.sum() + 1)
    )
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    num_dedicated = shape.embeddings - shape.classes
    class_totals = np.bincount(class_ids, smoothed_counts, shape.classes)
    parameters = initial_parameters(
        shape, np.maximum(class_totals / class_totals.sum(), 1e-9), seed
    )
    embedding = np.where(rank < num_dedicated, rank, num_dedicated + class_ids)
    return SubwordModel(
        shape,
        parameters,
        embedding,
        class_ids,
        np.log(smoothed_counts / class_totals[class_ids]),
    )


def _train_round(
    model: SubwordModel, packed: DataFrame, learning_rate: float, seed: int
) -> SubwordModel:
    """Train one replica per task and average their parameter updates, weighted by the number of steps."""
    broadcast_model = share(packed.sparkSession, model)

    def train_replica(chunks: Iterator[pa.Array]) -> np.ndarray:
        base_model = broadcast_model.value
        rng = np.random.default_rng(seed)
        steps = 0
        parameters = base_model.parameters.copy()
        network = Attention(parameters, base_model.shape)
        optimizer = Adam(parameters, learning_rate)
        for chunk in chunks:
            for inputs, targets in _iter_training_batches(
                base_model, unpack_ids(chunk, len(base_model.group) - 1)[0], rng
            ):
                optimizer.step(network.gradient(inputs, targets))
                steps += 1
        return steps * np.append(
            np.rint((parameters - base_model.parameters) * _FIXED_POINT_SCALE).astype(
                np.int64
            ),
            1,
        )

    totals = tree_sum_vectors(packed, train_replica, model.shape.size + 1)
    mean_update = totals[:-1] / (max(totals[-1], 1) * _FIXED_POINT_SCALE)
    return model._replace(
        parameters=(model.parameters + mean_update).astype(np.float32)
    )


def _iter_training_batches(
    model: SubwordModel, ids: np.ndarray, rng: np.random.Generator
) -> Iterator[list[np.ndarray]]:
    """Yield shuffled batches of windows over the concatenated texts, padding the last window by wrapping around."""
    context = model.shape.context
    sequences = [
        np.pad(sequence, (0, -len(ids) % context), "wrap")
        for sequence in model.inputs_and_targets(ids)
    ]
    order = rng.permutation(len(sequences[0]) // context)
    for batch_indices in np.array_split(order, -(-len(order) // BATCH_WINDOWS)):
        yield [
            sequence.reshape(-1, context).take(batch_indices, axis=0).astype(np.intp)
            for sequence in sequences
        ]
