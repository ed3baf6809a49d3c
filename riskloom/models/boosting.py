"""Histogram-based gradient boosting that trains many ensembles in shared, distributed passes.

MLlib scans all rows once per tree level for every class and fold. Here all ensembles share one
Spark job per level: rows stay on the executors, tasks build residual histograms, and the driver
selects splits from those histograms. Three groupings reduce the work:

- A *cell* holds the rows that share a bin in every feature, which no tree can separate. Rows are
  sampled individually for each tree and their labels aggregated by cell, so each level scans only
  the cells.
- A *run* holds the cells that differ only in the *widest* feature, the one with the most bins.
- A *segment* is a contiguous part of a run that no split divides. A tree cuts a run into only a
  few segments, and is traversed once per segment instead of once per cell.

Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.

Losses, step sizes and subsampling match MLlib, and so do the trees, with two exceptions: split
points come from all rows rather than a sample of a large table, and ties go to the first split.
"""

import gc
import itertools
import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, expr, lit, posexplode

from riskloom.models.subsets import SET_MASK_COLUMN, is_in_set

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_BLOCK_ROWS = 10_000
MAX_BLOCK_ROWS = 1_000_000

# Rows per run and batch assigned to the same block. Further chunks go to the following blocks.
_ROWS_PER_CHUNK = 64

# Boosting rounds per scan of the rows. Between scans, only the cell aggregates are read.
_ROUNDS_PER_AGGREGATION = 4

# Trees traversed over the same segments. More trees would make the segments too short.
_TREES_PER_TRAVERSAL = 8

# Arrow batches scored together. A single batch has too few rows per fold.
_BATCHES_PER_TRAVERSAL = 16

_DRAWS_PER_WORD = 32

# More objects than a task allocates, but fewer than importing NumPy and PySpark does.
_MAX_GC_TRACKED_OBJECTS = 20_000

# Relative differences below this are rounding noise.
_TOLERANCE = 1e-10


@dataclass
class Tree:
    """A regression tree grown level by level.

    ``splits`` holds (node, feature, last left bin) tuples; split k creates nodes 2k+1 and 2k+2.
    Each split has a gain, and each node has the count and mean residual of its sampled rows.
    ``parents`` holds the histograms of the last level's split nodes, keyed by their smaller child.
    """

    weight: float
    splits: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    counts: list[float] = field(default_factory=list)
    means: list[float] = field(default_factory=list)
    parents: dict[int, np.ndarray] = field(default_factory=dict)

    def steps(self) -> tuple[list, list]:
        """Return the splits and weighted node predictions that a task needs to apply the tree."""
        return self.splits, [self.weight * mean for mean in self.means]

    def wanted(self) -> list[int]:
        """Return the nodes whose histograms must be computed for the next level."""
        return list(self.parents) if self.counts else [0]

    def add_level(self, histograms: np.ndarray, shape: tuple, min_leaf: float) -> None:
        """Split each frontier node to maximize variance reduction.

        ``histograms`` is this ensemble's merged output of ``_compute_level_histograms``.
        """
        frontier_hists = self._with_siblings(histograms)
        offsets = np.cumsum([0, *shape[:-1]])
        cum_sums = np.concatenate(
            [hist.cumsum(2) for hist in np.split(frontier_hists, offsets[1:], 2)], 2
        )
        counts, totals = np.stack([cum_sums, cum_sums[..., -1:] - cum_sums], axis=1)
        means = totals / np.maximum(counts, 1)
        if not self.counts:
            self.counts, self.means = (
                counts[0, :, -1].tolist(),
                means[0, :, -1].tolist(),
            )
        gains = (
            counts.prod(0) * ((means[0] - means[1]) / np.maximum(counts.sum(0), 1)) ** 2
        )
        gains[counts.min(0) < min_leaf] = 0
        first_node, self.parents = len(self.counts) - len(gains), {}
        for i, gain in enumerate(gains):
            best = np.argmax(gain >= gain.max() * (1 - _TOLERANCE))
            if gain[best] > (_TOLERANCE * self.means[first_node + i]) ** 2:
                feature = int(offsets.searchsorted(best, "right")) - 1
                self.splits.append(
                    (first_node + i, feature, int(best - offsets[feature]))
                )
                self.parents[len(self.counts) + int(counts[:, i, best].argmin())] = (
                    frontier_hists[:, i]
                )
                self.gains.append(float(gain[best]))
                self.counts += counts[:, i, best].tolist()
                self.means += means[:, i, best].tolist()

    def _with_siblings(self, histograms: np.ndarray) -> np.ndarray:
        """Return the histograms of all frontier nodes, deriving siblings by subtraction."""
        frontier_hists = []
        for i, (node, parent) in enumerate(self.parents.items()):
            sibling = parent - histograms[:, i]
            # Clear rounding error from empty bins, or equivalent splits would get different gains.
            sibling[1, sibling[0] == 0] = 0
            frontier_hists += (
                [histograms[:, i], sibling] if node % 2 else [sibling, histograms[:, i]]
            )
        return np.stack(frontier_hists, axis=1) if frontier_hists else histograms


class SubsampleConfig(NamedTuple):
    """Row subsampling settings: each of the ``rounds`` samples a fraction ``share`` of the rows."""

    share: float
    seed: int
    rounds: int


class TrainingBlocks(NamedTuple):
    """Rows partitioned into blocks for boosting, with the bin count per training set and feature.

    Each block is (training set ID, output of ``_encode_runs``, cell sizes, rows).
    """

    rows: RDD
    shapes: dict[int, tuple]


def find_split_intervals(
    rows: DataFrame, set_ids: Sequence[int], inputs: Sequence[str], bins: int
) -> dict[int, list[np.ndarray]]:
    """Find the intervals that separate roughly equal-frequency bins, per training set and feature.

    Each array has a row of lower bounds and a row of upper bounds. No training set may be empty.
    """

    def select_intervals(key: tuple, value_counts: pa.Table) -> pa.Table:
        values, inverse = np.unique(
            value_counts["value"].to_numpy(), return_inverse=True
        )
        counts = np.bincount(inverse, value_counts["count"].to_numpy())
        split_indices = range(len(values) - 1)
        if len(values) > bins:
            stride = target = counts.sum() / bins
            split_indices = []
            for i, midpoint in enumerate((counts.cumsum() - counts / 2)[1:]):
                if midpoint > target:
                    split_indices.append(i)
                    target += stride
        bounds = np.concatenate([values[:-1][split_indices], values[1:][split_indices]])
        return pa.table({"fit": [key[0]], "feature": [key[1]], "ends": [bounds]})

    bounds_df = (
        rows.select(
            SET_MASK_COLUMN, posexplode(array(*inputs)).alias("feature", "value")
        )
        .groupBy(SET_MASK_COLUMN, "feature", "value")
        .count()
        .withColumn("fit", explode(lit(list(set_ids))))
        .filter(is_in_set(col("fit")))
        .groupBy("fit", "feature")
        .applyInArrow(select_intervals, "fit int, feature int, ends array<double>")
    )
    intervals = {
        (set_id, feature): np.reshape(bounds, (2, -1))
        for set_id, feature, bounds in bounds_df.collect()
    }
    return {
        set_id: [intervals[set_id, i] for i in range(len(inputs))] for set_id in set_ids
    }


def train_boosted_trees(
    blocks: TrainingBlocks, classes: int, parameters: dict
) -> dict[tuple[int, int], list[Tree]]:
    """Train one ensemble per training set and class, using MLlib GBT ``parameters``.

    The label is ``class``, or ``value`` for regression (when ``classes`` is 0).
    """
    num_rounds = parameters["maxIter"]
    max_depth = parameters["maxDepth"]
    min_leaf = parameters["minInstancesPerNode"] if max_depth else math.inf
    shapes = blocks.shapes
    ensembles = {key: [] for key in itertools.product(shapes, range(classes or 1))}

    def get_steps(start: int) -> dict:
        return {
            key: [tree.steps() for tree in trees[start:]]
            for key, trees in ensembles.items()
        }

    def add_trees(cells: RDD, start: int, number: int) -> None:
        for trees in ensembles.values():
            trees.append(Tree(parameters["stepSize"] if number else 1.0))
        for _ in range(max_depth or 1):
            pending_nodes = {
                key: trees[-1].wanted() for key, trees in ensembles.items()
            }
            if any(pending_nodes.values()):
                compute_level = partial(
                    _compute_level_histograms,
                    shapes,
                    classes,
                    number,
                    get_steps(start),
                    pending_nodes,
                )
                for key, histograms in (
                    cells.map(compute_level).reduce(_merge_sums).items()
                ):
                    ensembles[key][-1].add_level(histograms, shapes[key[0]], min_leaf)
        for trees in ensembles.values():
            trees[-1].parents.clear()

    with _persisted(
        blocks.rows.map(partial(_extract_labels_and_masks, classes))
    ) as labelled_rdd:
        for start in range(0, num_rounds, _ROUNDS_PER_AGGREGATION):
            round_indices = range(
                start, min(start + _ROUNDS_PER_AGGREGATION, num_rounds)
            )
            with _persisted(
                labelled_rdd.map(
                    partial(_aggregate_block, classes, round_indices, get_steps(0))
                )
            ) as cells:
                for round_idx in round_indices:
                    add_trees(cells, start, round_idx)
    return ensembles


def predict_fold_margins(
    rows: DataFrame,
    inputs: Sequence[str],
    passthrough_col: str,
    models: Mapping[int, tuple],
) -> DataFrame:
    """Return each row's ``fold``, ``passthrough_col`` and ``margins`` from its fold's ensembles.

    A fold's model holds the mean, standard deviation and scaled split points of each input, and the
    trees of each ensemble. Rows whose fold has no model are dropped.
    """
    fold_models = {
        fold: (features, [[tree.steps() for tree in trees] for trees in ensembles])
        for fold, (features, ensembles) in models.items()
    }

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(itertools.islice(batches, _BATCHES_PER_TRAVERSAL)):
            table = pa.Table.from_batches(batch_group)
            for fold in np.unique(table["fold"].to_numpy()).tolist():
                features, ensembles = fold_models[fold]
                fold_rows = table.filter(table["fold"].to_numpy() == fold)
                bins = [
                    split_points.searchsorted(
                        (fold_rows[name].to_numpy() - mean) / stddev
                    )
                    for name, (mean, stddev, split_points) in zip(inputs, features)
                ]
                bins = _downcast(np.array(bins))
                flat_margins = np.column_stack(
                    [_sum_tree_predictions(trees, bins) for trees in ensembles]
                ).ravel()
                margins = pa.ListArray.from_arrays(
                    np.arange(len(fold_rows) + 1) * len(ensembles), flat_margins
                )
                yield from fold_rows.select(["fold", passthrough_col]).append_column(
                    "margins", margins
                ).to_batches()

    feature_cols = (col(name).cast("double") for name in inputs)
    schema = f"{rows.select('fold', passthrough_col).schema.toNullable().toDDL()}, margins array<double>"
    scoring_df = rows.filter(col("fold").isin(*models)).select(
        "fold", passthrough_col, *feature_cols
    )
    return scoring_df.mapInArrow(predict, schema)


def deal_blocks(
    tables: Sequence[DataFrame],
    largest: int,
    inputs: Sequence[str],
    gaps: Mapping[int, Sequence[np.ndarray]],
    drawn: SubsampleConfig,
) -> TrainingBlocks:
    """Partition rows by run into blocks of bounded size, with the same number of blocks per task.

    ``tables`` contain the training sets that have split intervals in ``gaps``, each with at most
    ``largest`` rows. They must provide the ``inputs`` as doubles, and the label columns ``value``
    and ``class`` (zero-based).
    """
    split_points = {
        set_id: [lower for lower, _ in features] for set_id, features in gaps.items()
    }
    shapes = {
        set_id: tuple(len(points) + 1 for points in features)
        for set_id, features in split_points.items()
    }
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    parallelism = min(math.ceil(largest / MIN_BLOCK_ROWS), num_cores)
    num_partitions = parallelism * math.ceil(largest / parallelism / MAX_BLOCK_ROWS)
    block_multiple = num_partitions // math.gcd(num_partitions, len(split_points))
    blocks_per_set = block_multiple * math.ceil(
        largest / block_multiple / MAX_BLOCK_ROWS
    )
    sample_flags, mask_words = _build_sample_masks(*drawn)
    set_ids = list(split_points)
    mask_cols = list(mask_words)
    row_dtype = [
        ("cell", "i8"),
        ("value", "f8"),
        ("draws", "u4", (len(mask_cols),)),
        ("class", "u1"),
    ]

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        # A set's n-th row in a partition gets that partition's n-th sample mask, so sampling is
        # the same as when the set is fitted alone.
        unused_masks = dict.fromkeys(set_ids, np.empty((0, len(mask_cols)), "u4"))
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            columns = {name: np.asarray(batch[name]) for name in batch.schema.names}
            batch_masks = np.column_stack([columns[name] for name in mask_cols]).astype(
                "u4"
            )
            for set_idx, set_id in enumerate(set_ids):
                row_indices = np.flatnonzero(columns[SET_MASK_COLUMN] >> set_id & 1)
                rows = np.empty(len(row_indices), row_dtype)
                rows["draws"], unused_masks[set_id] = np.split(
                    np.vstack([unused_masks[set_id], batch_masks]), [len(row_indices)]
                )
                if not len(row_indices):
                    continue
                features, num_bins = _order_features_widest_last(shapes[set_id])
                bins = [
                    split_points[set_id][i].searchsorted(
                        columns[inputs[i]][row_indices]
                    )
                    for i in features
                ]
                rows["cell"] = np.ravel_multi_index(bins, num_bins)
                rows["value"], rows["class"] = (
                    columns["value"][row_indices],
                    columns["class"][row_indices],
                )
                block_ids = set_idx * blocks_per_set + _assign_blocks(
                    rows["cell"] // num_bins[-1], blocks_per_set
                )
                order = np.argsort(block_ids)
                unique_block_ids, starts = np.unique(
                    block_ids[order], return_index=True
                )
                parts = [
                    part.tobytes() for part in np.split(rows.take(order), starts[1:])
                ]
                batch_ids = np.full(len(parts), batch_id)
                yield pa.record_batch(
                    {"block": unique_block_ids, "source": batch_ids, "rows": parts}
                )

    def assemble_blocks(parts: Iterator[Row]) -> Iterator[tuple]:
        # Sort so that floating-point sums do not depend on shuffle arrival order.
        for block_id, block_parts in itertools.groupby(
            sorted(parts), lambda part: part.block
        ):
            set_id = set_ids[block_id // blocks_per_set]
            rows = np.frombuffer(b"".join(part.rows for part in block_parts), row_dtype)
            rows = rows.take(np.argsort(rows["cell"]))
            starts = np.flatnonzero(_run_start_mask(rows["cell"]))
            runs = _encode_runs(rows["cell"][starts], shapes[set_id])
            cell_sizes = _run_lengths(starts, len(rows))
            yield set_id, runs, _downcast(cell_sizes), rows

    block_dfs = (
        df.withColumns(sample_flags)
        .withColumns(mask_words)
        .select(SET_MASK_COLUMN, *inputs, "value", "class", *mask_words)
        .mapInArrow(split_into_blocks, "block long, source long, rows binary")
        for df in tables
    )
    partition_id = (col("block") % num_partitions).cast("int")
    shuffled_df = reduce(DataFrame.unionByName, block_dfs).repartitionById(
        num_partitions, partition_id
    )
    return TrainingBlocks(shuffled_df.rdd.mapPartitions(assemble_blocks), shapes)


def _extract_labels_and_masks(classes: int, block: tuple) -> tuple:
    """Return the block with its rows reduced to their labels and sample masks."""
    *cell_metadata, rows = block
    return (
        *cell_metadata,
        rows["class" if classes else "value"].copy(),
        rows["draws"].T.copy(),
    )


def _build_sample_masks(
    fraction: float, seed: int, num_rounds: int
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build a sampling flag column per round, and the bitmask columns that pack those flags.

    Two projections are needed because a single one generates code too large for the JVM to compile.
    """
    sample_flags = {
        f"drawn_{i}": expr(f"rand({seed + i + 1}) < {fraction}D")
        for i in range(num_rounds)
    }
    bits = [
        f"shiftleft(bigint({name}), {i % _DRAWS_PER_WORD})"
        for i, name in enumerate(sample_flags)
    ]
    mask_words = {
        f"word_{i}": expr(" | ".join(bits[i : i + _DRAWS_PER_WORD]))
        for i in range(0, num_rounds, _DRAWS_PER_WORD)
    }
    return sample_flags, mask_words


def _assign_blocks(run_ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Hash-partition rows into blocks by run ID, spreading out large runs to limit skew."""
    order = np.argsort(run_ids)
    _, starts, sizes = np.unique(run_ids[order], return_index=True, return_counts=True)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(run_ids)) - starts.repeat(sizes)
    return (
        (run_ids * 0x61C8864680B583EB >> 32) + ranks // _ROWS_PER_CHUNK
    ) % num_blocks


def _order_features_widest_last(shape: tuple) -> tuple[list[int], list[int]]:
    """Return the feature indices and their bin counts in the order used to compute cell IDs."""
    return sorted(range(len(shape)), key=shape.__getitem__), sorted(shape)


def _encode_runs(cells: np.ndarray, shape: tuple) -> tuple:
    """Encode sorted cell IDs as runs.

    Returns the widest feature, each cell's bin in that feature, a mask of the cells that start a
    run, and the bins of those cells.
    """
    features, num_bins = _order_features_widest_last(shape)
    run_ids, widest_bins = np.divmod(cells, num_bins[-1])
    is_run_start = _run_start_mask(run_ids)
    bins = np.array(np.unravel_index(cells[is_run_start], num_bins))[
        np.argsort(features)
    ]
    return (
        features[-1],
        _downcast(widest_bins),
        is_run_start,
        bins.astype(np.min_scalar_type(num_bins[-1] - 1)),
    )


def _split_into_segments(runs: tuple, splits: Sequence[tuple[int, int, int]]) -> tuple:
    """Cut runs at the splits and return each segment's start, length and first cell's bins."""
    widest, widest_bins, is_run_start, bins = runs
    is_segment_start = is_run_start.copy()
    for split_bin in {
        split_bin for _, feature, split_bin in splits if feature == widest
    }:
        is_segment_start |= _run_start_mask(widest_bins > split_bin)
    starts = np.flatnonzero(is_segment_start)
    bins = bins.take(is_run_start[starts].cumsum() - 1, axis=1)
    bins[widest] = widest_bins[starts]
    return starts, _run_lengths(starts, len(widest_bins)), bins


def _select_cells_in_nodes(
    runs: tuple, splits: Sequence[tuple[int, int, int]], nodes: Sequence[int]
) -> tuple:
    """Return an indexer for the cells in ``nodes``, and their segments re-encoded as runs."""
    if not splits:
        return slice(None), runs
    widest, widest_bins, *_ = runs
    starts, lengths, bins = _split_into_segments(runs, splits)
    selected = np.flatnonzero(np.equal.outer(nodes, _assign_nodes(splits, bins)).any(0))
    starts = starts[selected]
    lengths = lengths[selected]
    new_starts = lengths.cumsum() - lengths
    cell_indices = (starts - new_starts).repeat(lengths)
    cell_indices += np.arange(len(cell_indices))
    is_run_start = np.zeros(len(cell_indices), bool)
    is_run_start[new_starts] = True
    return cell_indices, (
        widest,
        widest_bins.take(cell_indices),
        is_run_start,
        bins.take(selected, axis=1),
    )


def _aggregate_block(classes: int, numbers: range, steps: dict, block: tuple) -> tuple:
    """Compute each cell's current margins and aggregate its sampled rows per round in ``numbers``.

    Margins are run-length encoded. Each round has per-class counts for classification, or counts
    and label totals for regression.
    """
    set_id, runs, cell_sizes, labels, sample_masks = block
    margins = []
    for class_idx in range(classes or 1):
        margin = _update_margins(
            np.zeros(len(cell_sizes)), steps[set_id, class_idx], runs
        )
        starts = np.flatnonzero(_run_start_mask(margin))
        margins.append(
            (margin[starts], _downcast(_run_lengths(starts, len(cell_sizes))))
        )
    group_ids = np.arange(len(cell_sizes)).repeat(cell_sizes)
    if classes:
        group_ids += len(cell_sizes) * labels.astype(int)
    round_stats = {}
    all_counts = np.bincount(group_ids, minlength=len(margins) * len(cell_sizes))
    all_counts = _downcast(all_counts)
    all_totals = None if classes else np.bincount(group_ids, labels)
    for round_idx in numbers:
        # Most rows are sampled, so it is faster to subtract the out-of-bag rows.
        word, bit = divmod(round_idx, _DRAWS_PER_WORD)
        oob_rows = np.flatnonzero(sample_masks[word] & np.uint32(1 << bit) == 0)
        oob_groups = group_ids.take(oob_rows)
        counts = all_counts - np.bincount(oob_groups, minlength=len(all_counts)).astype(
            all_counts.dtype
        )
        totals = (
            None
            if classes
            else all_totals - np.bincount(oob_groups, labels[oob_rows], len(cell_sizes))
        )
        round_stats[round_idx] = counts.reshape(len(margins), -1), totals
    return set_id, runs, margins, round_stats


def _compute_level_histograms(
    shapes: dict, classes: int, number: int, steps: dict, wanted: dict, cells: tuple
) -> dict:
    """Compute sampled row counts and residual sums by ensemble, ``wanted`` node and feature bin."""
    _freeze_worker_gc()
    set_id, all_runs, margins, round_stats = cells
    class_counts, totals = round_stats[number]
    all_counts = class_counts.sum(0, dtype=np.uint32)
    result = {}
    for class_idx, (values, repeats) in enumerate(margins):
        if not (nodes := wanted[set_id, class_idx]):
            continue
        *completed_trees, (splits, _) = steps[set_id, class_idx]
        selected, runs = _select_cells_in_nodes(all_runs, splits, nodes)
        counts = all_counts[selected].astype(float)
        label_totals = (class_counts[class_idx] if classes else totals)[selected]
        if len(counts):
            margin = _update_margins(
                values.repeat(repeats)[selected], completed_trees, runs
            )
            residuals = _compute_residuals(
                classes, number, counts, label_totals, margin
            )
            histograms = _compute_histograms(
                runs, shapes[set_id], splits, (counts, residuals)
            )
            result[set_id, class_idx] = np.concatenate(list(histograms), axis=2)[
                :, nodes
            ]
    return result


def _compute_histograms(
    runs: tuple,
    shape: tuple,
    splits: Sequence[tuple[int, int, int]],
    weights: Sequence[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield one histogram per feature, summing each weight by node and bin.

    Only the widest feature needs per-cell weights; the others use segment totals.
    """
    widest, widest_bins, *_ = runs
    starts, lengths, bins = _split_into_segments(runs, splits)
    nodes = _assign_nodes(splits, bins)
    num_nodes = 2 * len(splits) + 1
    segment_weights = [np.add.reduceat(weight, starts) for weight in weights]
    for feature, num_bins in enumerate(shape):
        if feature == widest:
            group_ids, hist_weights = (nodes * num_bins).repeat(lengths), weights
            group_ids += widest_bins
        else:
            group_ids, hist_weights = nodes * num_bins + bins[feature], segment_weights
        yield np.array(
            [np.bincount(group_ids, w, num_nodes * num_bins) for w in hist_weights]
        ).reshape(-1, num_nodes, num_bins)


def _compute_residuals(
    classes: int,
    number: int,
    counts: np.ndarray,
    totals: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    """Compute the pseudo-residuals for round ``number``, summed per cell.

    The first round fits the labels; later rounds fit the negative gradient of the logistic or
    squared loss. ``margins`` may be overwritten.
    """
    if not number:
        return 2.0 * totals - counts if classes else totals
    if not classes:
        return 2 * (totals - counts * margins)
    with np.errstate(over="ignore"):
        odds = np.exp(np.multiply(margins, -2, out=margins), out=margins)
    expected = np.divide(counts, np.add(odds, 1, out=odds), out=odds)
    return np.multiply(np.subtract(totals, expected, out=expected), 4, out=expected)


def _assign_nodes(
    splits: Sequence[tuple[int, int, int]], bins: np.ndarray
) -> np.ndarray:
    """Return the leaf node that each segment reaches."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for i, (node, feature, split_bin) in enumerate(splits):
        nodes += (nodes == node) * (
            (bins[feature] > split_bin) + nodes.dtype.type(2 * i + 1 - node)
        )
    return nodes.astype(np.intp)


def _update_margins(
    margins: np.ndarray, steps: Sequence[tuple], runs: tuple
) -> np.ndarray:
    """Add the given trees' predictions to the cell margins in place, and return the margins."""
    for start in range(0, len(steps), _TREES_PER_TRAVERSAL):
        trees = steps[start : start + _TREES_PER_TRAVERSAL]
        _, lengths, bins = _split_into_segments(
            runs, [split for splits, _ in trees for split in splits]
        )
        margins += _sum_tree_predictions(trees, bins).repeat(lengths)
    return margins


def _sum_tree_predictions(steps: Sequence[tuple], bins: np.ndarray) -> np.ndarray:
    return sum(
        np.array(values).take(_assign_nodes(splits, bins)) for splits, values in steps
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts


def _freeze_worker_gc() -> None:
    """Exclude a Python worker's loaded modules from cyclic garbage collection.

    Workers run a collection after every task, which takes longer than building a level's histograms.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max())))


def _merge_sums(left: dict, right: dict) -> dict:
    return left | {key: left.get(key, 0) + sums for key, sums in right.items()}


@contextmanager
def _persisted(rows: RDD) -> Iterator[RDD]:
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
