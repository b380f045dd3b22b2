"""Batched training of probe models: boosted trees that are fitted only for comparison.

MLlib runs one job per tree level per model, and job overhead far exceeds the cost of processing
the rows. Here a single job aggregates residuals by node and bin for many models: either the
feature importance models for all folds and labels, or all search trials on one fold. Binning,
sampling, splits and leaves follow `BoostedTrees.fit`; ties in gain depend on rounding.

Tasks are closures over plain values, so executors do not need to import this package.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.functions.sql import alias_agg_columns
from floorcast.modeling.boosting import DecisionTable, LabelScaler, Hyperparameters
from floorcast.modeling.sampling import (
    sample_node_features,
    sample_for_quantiles,
    row_sampling_expr,
)
from floorcast.modeling.splits import choose_partition_count
from floorcast.operators.correlation import Batches
from floorcast.operators.execution import checkpoint_root
from floorcast.operators.frames import union_all, with_expressions

MAX_SHARED_TRIALS = 32
"""Maximum number of trials trained in the same passes. Bounds histogram memory per task."""

# As in MLlib: the number of bins per feature, and the approximate sample size for their edges.
_NUM_BINS = 32
_QUANTILE_SAMPLE_ROWS = 10_000

_MAX_DEPTH = 4
_TREES_BEFORE_CACHING = 5
_TREES_BEFORE_CHECKPOINT = 50
_TRIAL_TASK_ROWS = 50_000
_MAX_COLLECTED_TASKS = 64
_MAX_COLLECTED_CELLS = 1 << 21

Block = tuple[int, np.ndarray, np.ndarray | None, np.ndarray, np.ndarray]
"""A batch of rows: dataset index, bins by feature, sample buckets by tree (if subsampling), and
targets and predictions by model. A row's bucket is the number of subsample rates excluding it."""

ModelKey = tuple[int, int]
"""A dataset index and the index of a model within that dataset."""

Splits = list[tuple[int, int, float]]
"""(leaf, feature, threshold) tuples. Split k moves a leaf's rows above the threshold to leaf k."""

Tree = tuple[Splits, np.ndarray]
"""A tree's splits and each leaf's contribution to the prediction."""


@dataclass(frozen=True)
class ProbeDataset:
    """Training rows with `pos`, fully imputed `feature_values`, and the labels in `scales`."""

    rows: DataFrame
    row_count: int
    scales: Mapping[str, LabelScaler]


def _make_leaf_router() -> Callable[[Splits, np.ndarray], np.ndarray]:
    """Return a function that maps splits and a (feature, row) array to each row's leaf index."""

    def route(splits: Splits, values: np.ndarray) -> np.ndarray:
        leaves = np.zeros(values.shape[1], np.min_scalar_type(len(splits)))
        for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
            leaves += (
                (leaves == leaf) & (values[feature] > threshold)
            ) * leaves.dtype.type(new_leaf - leaf)
        return leaves

    return route


def _table(splits: Splits, outputs: np.ndarray) -> DecisionTable:
    leaves = np.zeros(1, int)
    for new_leaf, (leaf, _, _) in enumerate(splits, start=1):
        leaves = np.concatenate([np.where(leaves == leaf, new_leaf, leaves), leaves])
    return DecisionTable([split[1:] for split in splits], outputs[leaves])


@dataclass(frozen=True)
class ProbeModel:
    """Boosted trees whose outputs are added to the label mean."""

    trees: list[Tree]
    mean: float

    @classmethod
    def of(
        cls, trees: Iterable[Tree], edges: np.ndarray, scaler: LabelScaler
    ) -> ProbeModel:
        """Build a model from trees that split on bin indices and predict the standardised label."""

        def resolve_thresholds(splits: Splits) -> Splits:
            return [
                (leaf, feature, float(edges[feature, bin_idx]))
                for leaf, feature, bin_idx in splits
            ]

        rescaled_trees = [
            (resolve_thresholds(splits), outputs * scaler.spread)
            for splits, outputs in trees
        ]
        return cls(rescaled_trees, scaler.mean)

    @cached_property
    def tables(self) -> list[DecisionTable]:
        """Each tree as a lookup table. Intended for trees of up to four levels."""
        return [_table(*tree) for tree in self.trees]

    def apply(self, df: DataFrame, output: str) -> DataFrame:
        """Add predictions as column `output`. `feature_values` must have no missing values."""
        trees = self.trees
        mean = self.mean
        route = _make_leaf_router()

        def predict(column: pa.Array) -> pa.Array:
            values = column.flatten().to_numpy().reshape(len(column), -1).T.copy()
            total = np.zeros(len(column))
            for splits, outputs in trees:
                total += outputs.take(route(splits, values))
            return pa.array(total + mean)

        return df.withColumn(output, F.arrow_udf(predict, "double")("feature_values"))


def _compute_bin_edges(datasets: Sequence[ProbeDataset], seed: int) -> np.ndarray:
    """Return inclusive upper edges by (dataset, feature, bin); last and unused bins get inf."""
    bin_counts = [min(_NUM_BINS, dataset.row_count) for dataset in datasets]
    fractions = [
        min(1.0, _QUANTILE_SAMPLE_ROWS / dataset.row_count) for dataset in datasets
    ]
    sample_sizes = [
        fraction * dataset.row_count
        for fraction, dataset in zip(fractions, datasets, strict=True)
    ]

    def find_edges(number: int, sample: Sequence[float]) -> list[float]:
        """Return equal-frequency split midpoints, zero-padding the sample to its expected size."""
        values, counts = np.unique([0.0, *sample], return_counts=True)
        counts = np.where(
            values == 0, sample_sizes[number] - np.count_nonzero(sample), counts
        )
        values = values[counts > 1e-9]
        cum_counts = counts[counts > 1e-9].cumsum().tolist()
        midpoints = ((values[:-1] + values[1:]) / 2).tolist()
        if len(midpoints) < bin_counts[number]:
            return midpoints
        selected = []
        target_count = sample_sizes[number] / bin_counts[number]
        for midpoint, cum_count, next_cum_count in zip(
            midpoints, cum_counts, cum_counts[1:]
        ):
            if abs(cum_count - target_count) < abs(next_cum_count - target_count):
                selected.append(midpoint)
                target_count += sample_sizes[number] / bin_counts[number]
        return selected

    samples_df = union_all(
        sample_for_quantiles(
            dataset.rows.select("feature_values"), fraction, seed
        ).selectExpr(
            f"{dataset_idx} AS number", "posexplode(feature_values) AS (feature, value)"
        )
        for dataset_idx, (dataset, fraction) in enumerate(
            zip(datasets, fractions, strict=True)
        )
    )
    grouped_df = samples_df.groupBy("number", "feature").agg(
        *alias_agg_columns(sample="collect_list(value)")
    )
    edges_by_key = grouped_df.rdd.map(
        lambda row: (row[:2], find_edges(row.number, row.sample))
    ).collectAsMap()
    edges = np.full(
        (
            len(datasets),
            len(edges_by_key) // len(datasets),
            max(map(len, edges_by_key.values())) + 1,
        ),
        np.inf,
    )
    for key, feature_edges in edges_by_key.items():
        edges[key][: len(feature_edges)] = feature_edges
    return edges


def _subsample_rates(settings: Iterable[Hyperparameters]) -> list[float]:
    return sorted({params.row_share for params in settings if params.row_share < 1})


def _build_binned_blocks(
    number: int,
    dataset: ProbeDataset,
    edges: np.ndarray,
    settings: Sequence[Hyperparameters],
) -> RDD[Block]:
    """Pack dataset `number` into blocks of uint8 bins, standardised labels and zero predictions."""
    scales = {label: tuple(scaler) for label, scaler in dataset.scales.items()}
    df = dataset.rows
    shares = _subsample_rates(settings)
    model_count = len(settings)
    if shares:
        draws_expr = row_sampling_expr(
            settings[0].seed, max(params.trees for params in settings)
        )
        df = with_expressions(df, draws=draws_expr)

    def to_transposed_matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1).T

    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            values = to_transposed_matrix(batch["feature_values"])
            sample_buckets = None
            bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
            if shares:
                sample_buckets = np.searchsorted(
                    shares, to_transposed_matrix(batch["draws"]), "right"
                ).astype(np.uint8)
            labels = np.array(
                [batch[label].to_numpy(zero_copy_only=False) for label in scales]
            )
            if not np.isfinite(labels).all():
                raise ValueError("labels must not be null, NaN or infinite")
            means, spreads = np.array(list(scales.values())).T[..., None]
            block = (
                number,
                bins,
                sample_buckets,
                (labels - means) / spreads,
                np.zeros((model_count, len(batch))),
            )
            yield pa.record_batch([[pickle.dumps(block)]], names=["block"])

    return df.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _make_prediction_updater(
    rounds: Sequence[Mapping[ModelKey, Tree]],
) -> Callable[[Block], Block]:
    """Return a function that adds the tree outputs from `rounds` to a block's predictions."""
    trees = [item for round_trees in rounds for item in round_trees.items()]
    route = _make_leaf_router()

    def update(block: Block) -> Block:
        dataset_idx, bins, sample_buckets, targets, predictions = block
        predictions = predictions.copy()
        for (tree_dataset_idx, model_idx), (splits, outputs) in trees:
            if tree_dataset_idx == dataset_idx:
                predictions[model_idx] += outputs.take(route(splits, bins))
        return dataset_idx, bins, sample_buckets, targets, predictions

    return update


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / np.maximum(count, 1)) / np.maximum(count, 1)


class _TreeBuilder:
    """Builds a model's next tree, one level per pass, until no `open` leaves remain."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Hyperparameters,
        number: int,
        edges: np.ndarray,
    ) -> None:
        self.settings = settings
        self.splits: Splits = []
        self.open = [0]
        self._levels = 0
        self._moments: dict[int, np.ndarray] = {}
        self._varies = np.isfinite(edges[:, 0])
        self._draws = sample_node_features(spark, settings, number, len(edges))
        # As in MLlib, the first tree has no shrinkage and later ones use doubled residuals for gain.
        self._rate, self._gain_scale = (
            (settings.learning_rate, 4) if number else (1.0, 1)
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Split each open leaf by maximum variance reduction. Ties go to the first candidate."""
        features = np.array([next(self._draws) for _ in self.open])
        left = histograms[:, features, np.arange(len(features))[:, None]].cumsum(
            axis=-1
        )
        right = left[..., -1:] - left
        if not self._moments:
            self._moments[0] = (left + right)[
                :, 0, self._varies[features[0]].argmax(), 0
            ]
        parent = np.transpose([self._moments[leaf] for leaf in self.open])[
            ..., None, None
        ]
        gains = _variance(parent)
        for child in (left, right):
            gains = gains - child[0] / np.maximum(parent[0], 1) * _variance(child)
        has_min_rows = np.minimum(left[0], right[0]) >= self.settings.min_leaf_rows
        gains = np.where(
            has_min_rows & (gains * self._gain_scale >= self.settings.min_gain),
            gains,
            0,
        )
        children = []
        for i, leaf in enumerate(self.open):
            best = i, *divmod(int(gains[i].argmax()), gains.shape[-1])
            if gains[best] > 0 and self.settings.depth:
                self.splits.append((leaf, int(features[best[:2]]), best[2]))
                self._moments |= {
                    leaf: left[:, *best],
                    len(self.splits): right[:, *best],
                }
                children += [leaf, len(self.splits)]
        self._levels += 1
        # MLlib samples features for the most recently created node first.
        self.open = [leaf for leaf in reversed(children) if self._may_split(leaf)]

    def _may_split(self, leaf: int) -> bool:
        if self._levels >= self.settings.depth:
            return False
        return (
            abs(_variance(self._moments[leaf])) * self._gain_scale
            >= np.finfo(float).eps
        )

    def finished(self) -> Tree:
        count, total, _ = np.transpose(list(self._moments.values()))
        return self.splits, total / np.maximum(count, 1) * self._rate


def _compute_histograms(
    blocks: RDD[Block],
    builders: Mapping[ModelKey, _TreeBuilder],
    tree_idx: int,
    shares: Sequence[float],
    edges: np.ndarray,
) -> Iterator[tuple[ModelKey, np.ndarray]]:
    """Compute each model's residual count, sum and sum of squares by feature, open leaf and bin."""
    dataset_count, feature_count, bin_count = edges.shape
    tree_states = {
        key: (builder.splits, builder.open, builder.settings.row_share)
        for key, builder in builders.items()
    }
    route = _make_leaf_router()

    def compute_block_histograms(block: Block) -> Iterator[tuple[ModelKey, np.ndarray]]:
        dataset_idx, all_bins, sample_buckets, targets, predictions = block
        for model_idx, residuals in enumerate(targets - predictions):
            if (dataset_idx, model_idx) not in tree_states:
                continue
            (splits, open_leaves, subsample_rate), bins = (
                tree_states[dataset_idx, model_idx],
                all_bins,
            )
            if subsample_rate < 1:
                sampled_rows = np.flatnonzero(
                    sample_buckets[tree_idx] <= shares.index(subsample_rate)
                )
                bins = bins.take(sampled_rows, axis=1)
                residuals = residuals[sampled_rows]
            weights = (None, residuals, residuals**2)
            leaf_count = len(splits) + 1
            leaf_offsets = route(splits, bins).astype(np.intp) * bin_count
            sums = np.empty((len(weights), feature_count, leaf_count * bin_count))
            for feature, feature_bins in enumerate(bins):
                cell_indices = leaf_offsets + feature_bins
                for moment, weight in enumerate(weights):
                    sums[moment, feature] = np.bincount(
                        cell_indices, weight, sums.shape[-1]
                    )
            yield (dataset_idx, model_idx), sums.reshape(
                *sums.shape[:2], leaf_count, -1
            ).take(open_leaves, 2)

    def sum_by_model(
        partials: Iterable[tuple[ModelKey, np.ndarray]],
    ) -> Iterator[tuple[ModelKey, np.ndarray]]:
        totals = {}
        for key, sums in partials:
            totals[key] = totals.get(key, 0) + sums
        return iter(totals.items())

    histograms_rdd = blocks.flatMap(compute_block_histograms).mapPartitions(
        sum_by_model
    )
    task_count = blocks.getNumPartitions()
    leaves_per_task = (
        sum(len(builder.open) for builder in builders.values()) / dataset_count
    )
    cell_count = task_count * leaves_per_task * feature_count * bin_count
    if task_count > _MAX_COLLECTED_TASKS or cell_count > _MAX_COLLECTED_CELLS:
        histograms_rdd = histograms_rdd.reduceByKey(
            np.add, min(len(builders), _MAX_COLLECTED_TASKS)
        )
    return sum_by_model(histograms_rdd.collect())


def _fit_boosted_trees(
    spark: SparkSession,
    blocks: RDD[Block],
    edges: np.ndarray,
    settings: Sequence[Hyperparameters],
) -> dict[ModelKey, list[Tree]]:
    """Fit one model per dataset and hyperparameter set, sharing one job per tree level.

    Blocks are cached with their updated predictions every few trees.
    """
    params_by_model = {
        (dataset_idx, model_idx): params
        for dataset_idx in range(len(edges))
        for model_idx, params in enumerate(settings)
    }
    shares = _subsample_rates(settings)
    rounds: list[dict[ModelKey, Tree]] = []
    # Checkpoint to truncate lineage; otherwise every task would carry the plans of all datasets.
    checkpoint_root(spark)
    blocks.checkpoint()
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        for tree_idx in range(max(params.trees for params in settings)):
            uncached_rounds = rounds[tree_idx - tree_idx % _TREES_BEFORE_CACHING :]
            if rounds and not uncached_rounds:
                updated_rdd = cached_rdds[-1].map(
                    _make_prediction_updater(rounds[-_TREES_BEFORE_CACHING:])
                )
                cached_rdds.append(
                    updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                if tree_idx % _TREES_BEFORE_CHECKPOINT == 0:
                    updated_rdd.checkpoint()
            current_rdd = cached_rdds[-1].map(_make_prediction_updater(uncached_rounds))
            builders = {
                key: _TreeBuilder(spark, params, tree_idx, edges[key[0]])
                for key, params in params_by_model.items()
                if tree_idx < params.trees
            }
            while active_builders := {
                key: builder for key, builder in builders.items() if builder.open
            }:
                for key, histograms in _compute_histograms(
                    current_rdd, active_builders, tree_idx, shares, edges
                ):
                    active_builders[key].grow(histograms)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            rounds.append(
                {key: builder.finished() for key, builder in builders.items()}
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return {
        key: [trees[key] for trees in rounds if key in trees] for key in params_by_model
    }


def fit_probes(
    datasets: Sequence[ProbeDataset], settings: Hyperparameters
) -> list[dict[str, ProbeModel]]:
    """Fit one model per dataset and label. Datasets must have equal feature and label counts.

    Every tree uses all rows. Only bin edges and histograms are collected to the driver.
    """
    is_subsampled = min(settings.row_share, settings.feature_share) < 1
    if is_subsampled or settings.split_penalty or not 1 <= settings.depth <= _MAX_DEPTH:
        raise ValueError(
            f"a probe is shallow, and neither sampled nor penalised: {settings}"
        )
    spark = datasets[0].rows.sparkSession
    edges = _compute_bin_edges(datasets, settings.seed)
    total_rows = sum(dataset.row_count for dataset in datasets)
    label_params = [settings] * len(datasets[0].scales)

    def repartition(dataset: ProbeDataset) -> ProbeDataset:
        partition_count = max(
            1,
            round(choose_partition_count(total_rows) * dataset.row_count / total_rows),
        )
        return replace(
            dataset,
            rows=dataset.rows.repartition(partition_count, "pos").sortWithinPartitions(
                "pos"
            ),
        )

    block_rdds = [
        _build_binned_blocks(i, repartition(dataset), edges[i], label_params)
        for i, dataset in enumerate(datasets)
    ]
    trees = _fit_boosted_trees(
        spark, spark.sparkContext.union(block_rdds), edges, label_params
    )
    return [
        {
            label: ProbeModel.of(
                trees[dataset_idx, model_idx], edges[dataset_idx], scaler
            )
            for model_idx, (label, scaler) in enumerate(dataset.scales.items())
        }
        for dataset_idx, dataset in enumerate(datasets)
    ]


def fit_trials(
    train: ProbeDataset, settings: Sequence[Hyperparameters]
) -> list[ProbeModel]:
    """Fit one model per hyperparameter set on a single-label dataset. All must use the same seed.

    Rows are sampled by their position in the dataset's partitions, matching `BoostedTrees.fit`.
    """
    if (
        len(settings) > MAX_SHARED_TRIALS
        or len({params.seed for params in settings}) != 1
    ):
        raise ValueError(
            f"passes are shared by 1 to {MAX_SHARED_TRIALS} trials of one seed"
        )
    for params in settings:
        fractions = params.learning_rate / 2, params.row_share, params.feature_share
        if (
            min(params.trees, params.min_leaf_rows, params.depth + 1, *fractions) <= 0
            or max(fractions) > 1
        ):
            raise ValueError(f"no trees can be fitted with {params}")
    (scaler,), edges = train.scales.values(), _compute_bin_edges(
        [train], settings[0].seed
    )
    partition_count = math.ceil(train.row_count / _TRIAL_TASK_ROWS)
    blocks = _build_binned_blocks(0, train, edges[0], settings).coalesce(
        partition_count
    )
    trees = _fit_boosted_trees(train.rows.sparkSession, blocks, edges, settings)
    return [
        ProbeModel.of(model_trees, edges[0], scaler) for model_trees in trees.values()
    ]
