"""Train, apply and save tree ensembles that predict PM2.5.

MLlib fits them while its dense histograms are cheap. Beyond that, `growth` fits the same model
types and sizes from sparse histograms. Both use all rows and one bin per category value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from tunnelair import settings
from tunnelair.concurrency import map_concurrently, run_concurrently
from tunnelair.functions.draws import SEED, deterministic_uniform, sample_fraction
from tunnelair.learning.bins import BinnedFeature
from tunnelair.learning.features import (
    CALENDAR_FEATURES,
    FEATURES,
    FLAG_FEATURES,
    INDEX_FEATURES,
    LABEL,
)
from tunnelair.learning.growth import TreeTrainer
from tunnelair.learning.trees import TreeEnsemble
from tunnelair.learning.vocabulary import Vocabulary
from tunnelair.sources.files import HadoopPath

FOREST, BOOSTED = "random_forest", "gbt"

# Categorical splits need one bin per value, and MLlib applies a single maxBins to all features.
# Continuous features are therefore pre-binned to this size, so only categorical bin counts grow.
MEASURE_BINS = 128
_BIN_SUFFIX = "_bin"

# Sample size for computing bin edges, matching what MLlib itself would sample.
_EDGE_SAMPLE_ROWS = MEASURE_BINS**2

# Training a forest uses about a kilobyte of memory per row.
_MAX_ROWS_PER_TASK = 1_000_000

# Merging the histograms of one more task costs about as much as a pass over this many rows.
_MERGE_COST_ROWS = 15_000


@dataclass(frozen=True)
class EnsembleConfig:
    """The type and size of a tree ensemble."""

    kind: str
    n_trees: int
    depth: int

    def estimator(self, max_bins: int) -> RandomForestRegressor | GBTRegressor:
        common_params = {
            "labelCol": LABEL,
            "maxDepth": self.depth,
            "maxBins": max_bins,
            "seed": SEED,
        }
        if self.kind == FOREST:
            # Without the node ID cache, every pass would ship all trees and traverse them from the root.
            return RandomForestRegressor(
                numTrees=self.n_trees, cacheNodeIds=True, **common_params
            )
        return GBTRegressor(maxIter=self.n_trees, lossType="squared", **common_params)

    def grown_by(self, trainer: TreeTrainer) -> TreeEnsemble:
        return (trainer.forest if self.kind == FOREST else trainer.boosted)(
            self.n_trees, self.depth
        )


# The two models that the learning job compares.
FULL_FOREST = EnsembleConfig(FOREST, n_trees=80, depth=10)
FULL_BOOSTED = EnsembleConfig(BOOSTED, n_trees=50, depth=6)

# A smaller model for jobs that train repeatedly.
LIGHT_FOREST = EnsembleConfig(FOREST, n_trees=12, depth=7)


@dataclass(frozen=True)
class Model:
    """A fitted ensemble together with the vocabulary of its training data.

    `stages` either ends in an MLlib tree model or only bins continuous features for `grown`.
    """

    vocabulary: Vocabulary
    stages: PipelineModel
    grown: TreeEnsemble | None = None

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return predict_models({"prediction": self}, examples)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total error reduction across all splits."""
        if self.grown:
            input_cols, importances = self.grown.inputs, self.grown.importances()
        else:
            _, assembler, regressor = self.stages.stages
            input_cols, importances = (
                assembler.getInputCols(),
                regressor.featureImportances.toArray().tolist(),
            )
        return {
            name.removesuffix(_BIN_SUFFIX): importance
            for name, importance in zip(input_cols, importances)
        }

    def save(self, path: str) -> Model:
        """Save the model under `path` and return a copy that does not depend on the workspace."""
        self.stages.write().overwrite().save(f"{path}/trees")
        if self.grown:
            self.grown.save(f"{path}/grown")
        return Model(
            self.vocabulary.save(f"{path}/vocabulary"), self.stages, self.grown
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether the model is fully saved by checking the vocabulary, which is written last."""
        return HadoopPath(spark, f"{path}/vocabulary").is_complete()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        pipeline = PipelineModel.load(f"{path}/trees")
        is_binning_only = isinstance(pipeline.stages[-1], Bucketizer)
        return cls(
            vocabulary,
            pipeline,
            TreeEnsemble.load(spark, f"{path}/grown") if is_binning_only else None,
        )


def predict_models(models: Mapping[str, Model], examples: DataFrame) -> DataFrame:
    """Add one prediction column per model, named by its key, in a single pass.

    Models that were trained together share the encoding and binning steps.
    """
    df = examples
    output_cols = list(examples.columns)
    applied_stage_ids = None
    for name, model in models.items():
        *feature_stages, regressor = (
            [*model.stages.stages, model.grown] if model.grown else model.stages.stages
        )
        stage_ids = [id(stage) for stage in (model.vocabulary, *feature_stages)]
        if stage_ids != applied_stage_ids:
            df = PipelineModel(feature_stages).transform(
                model.vocabulary.encode(df.select(*output_cols))
            )
            applied_stage_ids = stage_ids
        if model.grown:
            df = regressor.transform(
                df, _binned_features(regressor.inputs, model.vocabulary)
            )
        else:
            df = regressor.transform(df)
        df = df.withColumnRenamed("prediction", name)
        output_cols.append(name)
    return df.select(*output_cols)


class TrainingStats(NamedTuple):
    """Optional precomputed row count and `label_counts` of the training data."""

    n_rows: int | None = None
    labels: DataFrame | None = None


def train(
    examples: DataFrame,
    config: EnsembleConfig = LIGHT_FOREST,
    features: Sequence[str] = FEATURES,
    stats: TrainingStats = TrainingStats(),
) -> Model:
    """Fit one model. `examples` is scanned several times; passing `stats` saves two scans."""
    return train_models(examples, [config], features, stats)[0]


def train_models(
    examples: DataFrame,
    configs: Sequence[EnsembleConfig],
    features: Sequence[str] = FEATURES,
    stats: TrainingStats = TrainingStats(),
) -> list[Model]:
    """Fit several models concurrently, on the same rows and with the same vocabulary."""
    spark = examples.sparkSession
    continuous_cols = [
        name
        for name in features
        if name not in (*CALENDAR_FEATURES, *FLAG_FEATURES, *INDEX_FEATURES)
    ]
    vocabulary, (n_rows, bucketizer) = run_concurrently(
        spark,
        lambda: Vocabulary.learn(examples, stats.labels),
        lambda: _count_and_fit_bucketizer(examples, continuous_cols, stats.n_rows),
    )
    input_cols = [
        name + _BIN_SUFFIX if name in continuous_cols else name for name in features
    ]
    cardinalities = _category_cardinalities(vocabulary)
    if n_rows * max(
        MEASURE_BINS, *cardinalities.values()
    ) > settings.get_max_dense_tree_cells(spark):
        binned_features = _binned_features(input_cols, vocabulary)
        with TreeTrainer.on(
            bucketizer.transform(vocabulary.encode(examples)), n_rows, binned_features
        ) as trainer:
            ensembles = map_concurrently(
                spark, lambda config: config.grown_by(trainer), configs
            )
        return [
            Model(vocabulary, PipelineModel([bucketizer]), regressor)
            for regressor in ensembles
        ]

    # MLlib allows no more bins than rows. Unseen values are then scored without a dedicated bin.
    cardinalities = {
        name: min(cardinality, n_rows) for name, cardinality in cardinalities.items()
    }
    binned_df = bucketizer.transform(
        repartition_for_training(vocabulary.encode(examples), n_rows)
    )
    for name in bucketizer.getOutputCols():
        binned_df = binned_df.withMetadata(name, {"ml_attr": {"type": "numeric"}})
    for name, cardinality in cardinalities.items():
        if cardinality > 1:
            # VectorAssembler only respects this metadata on double columns.
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
            binned_df = binned_df.withColumn(name, binned_df[name].cast("double"))
            binned_df = binned_df.withMetadata(name, nominal_metadata)
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    train_df = assembler.transform(binned_df).select(LABEL, "features").persist()
    max_bins = max([MEASURE_BINS, *cardinalities.values()])
    try:
        regressors = map_concurrently(
            spark, lambda config: config.estimator(max_bins).fit(train_df), configs
        )
    finally:
        train_df.unpersist()
    return [
        Model(vocabulary, PipelineModel([bucketizer, assembler, regressor]))
        for regressor in regressors
    ]


def _category_cardinalities(vocabulary: Vocabulary) -> dict[str, int]:
    """Return each index column's cardinality: one per known value, plus one for unseen values."""
    return {f"{category}_idx": n + 1 for category, n in vocabulary.n_labels.items()}


def _binned_features(
    names: Sequence[str], vocabulary: Vocabulary
) -> list[BinnedFeature]:
    cardinalities = _category_cardinalities(vocabulary)
    return [
        BinnedFeature(
            name, cardinalities.get(name, MEASURE_BINS), name in cardinalities
        )
        for name in names
    ]


def _count_and_fit_bucketizer(
    examples: DataFrame, continuous_cols: Sequence[str], n_rows: int | None
) -> tuple[int, Bucketizer]:
    n_rows = examples.count() if n_rows is None else n_rows
    return n_rows, _fit_quantile_bucketizer(
        _sample_for_bin_edges(examples, continuous_cols, n_rows), continuous_cols
    )


def _sample_for_bin_edges(
    examples: DataFrame, continuous_cols: Sequence[str], n_rows: int
) -> list[Row]:
    """Collect a deterministic sample: the rows with the smallest random keys.

    Pre-filtering on the key stops each task from sending a full sample of its own. The filter
    leaves too few rows only when many share an ID; in that case, fall back to all rows.
    """
    sample_key = deterministic_uniform("reading_id", "bins")

    def collect_sample(df: DataFrame) -> list[Row]:
        return (
            df.orderBy(sample_key, "timestamp")
            .limit(_EDGE_SAMPLE_ROWS)
            .select(*continuous_cols)
            .collect()
        )

    sample = collect_sample(
        examples.filter(sample_key < sample_fraction(2 * _EDGE_SAMPLE_ROWS, n_rows))
    )
    return (
        sample
        if len(sample) == min(n_rows, _EDGE_SAMPLE_ROWS)
        else collect_sample(examples)
    )


def _fit_quantile_bucketizer(
    rows: Sequence[Row], continuous_cols: Sequence[str]
) -> Bucketizer:
    """Build a Bucketizer with at most `MEASURE_BINS` quantile bins per continuous feature."""
    if not rows:
        raise ValueError("There are no rows to train on")
    probabilities = np.arange(1, MEASURE_BINS) / MEASURE_BINS
    edges = np.quantile(
        np.array([tuple(row) for row in rows], float), probabilities, 0, method="higher"
    )
    return Bucketizer(
        splitsArray=[
            [-math.inf, *np.unique(column).tolist(), math.inf] for column in edges.T
        ],
        inputCols=list(continuous_cols),
        outputCols=[name + _BIN_SUFFIX for name in continuous_cols],
    )


def repartition_for_training(examples: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly with deterministic contents and order, however similar the rows are.

    MLlib draws its bootstrap samples by partition and position. A partition that is recomputed
    after executor loss, or in a later run, therefore gets the same samples. Sorting by the
    label sends consecutive rows to the same tree nodes, which improves CPU cache locality.
    """
    cores = examples.sparkSession.sparkContext.defaultParallelism
    optimal_tasks = min(cores, math.sqrt(n_rows / _MERGE_COST_ROWS))
    n_tasks = math.ceil(max(optimal_tasks, n_rows / _MAX_ROWS_PER_TASK))
    sort_cols = (LABEL, "reading_id", "timestamp")
    return examples.repartition(n_tasks, "reading_id").sortWithinPartitions(*sort_cols)
