"""Random forests and gradient-boosted trees, trained on all rows and returned as MLlib models."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from meterlens.config import LABEL, PREDICTION, SEED
from meterlens.errors import NoTrainingRows
from meterlens.functions.literals import array_literal
from meterlens.functions.quoting import col, quote_identifiers
from meterlens.models.forest_nodes import (
    BINS,
    compute_bin_edges,
    build_binned_blocks,
    grow_nodes,
)
from meterlens.session import run_in_parallel, create_small_dataframe
from meterlens.sources.workspace import materialize, new_run_dir

_VECTOR = "feature_vector"
_MAX_DEPTH = 30
_GROVES = 8

# Every partition, regardless of size, builds and shuffles a histogram for each active node, so small
# partitions cost more than they save. A forest has more active nodes than a boosted tree.
_FOREST_PARTITION_ROWS = 25_000
_BOOSTING_PARTITION_ROWS = 10_000


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=quote_identifiers(features), outputCol=_VECTOR)


def _partition_count(
    train: DataFrame, target_partition_rows: int, tasks_per_core: float
) -> int:
    """Derive a partition count from the row count, capped by the available cores to bound the histogram shuffle."""
    num_rows = train.count()
    if not num_rows:
        raise NoTrainingRows("there are no rows to fit")
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    return math.ceil(min(num_rows / target_partition_rows, num_cores * tasks_per_core))


def _repartition_deterministically(rows: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition and sort by all columns so that a given seed always draws the same samples."""
    columns = quote_identifiers(rows.columns)
    return rows.repartition(partitions, *columns).sortWithinPartitions(columns)


def _build_training_vectors(
    train: DataFrame, features: Sequence[str], partitions: int
) -> DataFrame:
    repartitioned = _repartition_deterministically(
        train.select(quote_identifiers([LABEL, *features])), partitions
    )
    return materialize(
        _build_assembler(features).transform(repartitioned).select(_VECTOR, LABEL)
    )


@dataclass(frozen=True)
class Forest:
    """A random forest that averages bootstrapped trees and considers all features at each split. See `forest_nodes`.

    MLlib needs several times a model's size in memory to load it, so the trees are loaded as subforests ("groves")
    whose grouping is independent of data size. `groves_at_once` bounds that memory without changing the model.
    """

    trees: int = 300
    depth: int = 10
    seed: int = SEED
    groves_at_once: int = field(default=_GROVES // 2, compare=False, repr=False)

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 <= self.depth <= _MAX_DEPTH:
            raise ValueError(
                f"a forest needs at least one tree, and a depth from 0 to {_MAX_DEPTH}"
            )

    def fit(self, train: DataFrame, features: Sequence[str]) -> PipelineModel:
        """Train the forest. The returned pipeline adds `prediction` and can be saved like any MLlib model."""
        nodes, center, bin_edges = self._grow(train, features)
        num_subforests = min(_GROVES, self.trees)
        tree_counts = [
            len(range(idx, self.trees, num_subforests)) for idx in range(num_subforests)
        ]
        output_cols = [f"grove_{idx}" for idx in range(num_subforests)]
        materialized = materialize(nodes.repartition(num_subforests, "tree"))

        def load_subforest(idx: int) -> RandomForestRegressionModel:
            subforest = materialized.where(
                f"tree % {num_subforests} = {idx}"
            ).withColumn("tree", expr(f"tree div {num_subforests}"))
            mllib_nodes = _to_mllib_nodes(subforest, center, bin_edges)
            return replace(self, trees=tree_counts[idx])._as_model(
                mllib_nodes, len(features), output_cols[idx]
            )

        load_tasks = (partial(load_subforest, idx) for idx in range(num_subforests))
        models = run_in_parallel(
            train.sparkSession, *load_tasks, at_once=self.groves_at_once
        )
        weighted_sum = " + ".join(
            f"{count} * {name}"
            for count, name in zip(tree_counts, output_cols, strict=True)
        )
        averaging_stage = SQLTransformer(
            statement=f"SELECT * EXCEPT ({', '.join([_VECTOR, *output_cols])}), "
            f"({weighted_sum}) / {self.trees} AS {PREDICTION} FROM __THIS__"
        )
        return PipelineModel([_build_assembler(features), *models, averaging_stage])

    def importances(
        self, train: DataFrame, features: Sequence[str]
    ) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, averaged over the trees."""
        splits = self._grow(train, features)[0].where("feature >= 0")
        # Sum in sorted order so that floating-point results are reproducible across runs.
        gain = aggregate(
            sort_array(collect_list("gain")), lit(0.0), lambda acc, x: acc + x
        )
        gains = np.zeros((self.trees, len(features)))
        for tree, feature, reduction in (
            splits.groupBy("tree", "feature").agg(gain).collect()
        ):
            gains[tree, feature] = reduction
        scores = sum(tree_gains / (tree_gains.sum() or 1.0) for tree_gains in gains)
        return dict(
            zip(features, (scores / (scores.sum() or 1.0)).tolist(), strict=True)
        )

    def _grow(
        self, train: DataFrame, features: Sequence[str]
    ) -> tuple[DataFrame, float, list[np.ndarray]]:
        """Grow all trees and return their nodes, the offset subtracted from the labels and each feature's bin edges."""
        partitions = _partition_count(train, _FOREST_PARTITION_ROWS, 1)
        double_cols = (
            col(name).cast("double").alias(f"column_{n}")
            for n, name in enumerate([LABEL, *features])
        )
        rows = train.select(*double_cols)
        center, bin_edges = compute_bin_edges(rows)
        blocks = build_binned_blocks(
            _repartition_deterministically(rows, partitions), center, bin_edges
        )
        return grow_nodes(blocks, self.trees, self.depth, self.seed), center, bin_edges

    def _as_model(
        self, nodes: DataFrame, num_features: int, output: str
    ) -> RandomForestRegressionModel:
        """Write the output of `_to_mllib_nodes` in MLlib's persistence format and load it as a random forest model."""
        spark = nodes.sparkSession
        model_dir = new_run_dir(nodes.sparkSession, "forest")

        def build_metadata(model_type: str, **params) -> str:
            column_params = {
                "featuresCol": _VECTOR,
                "labelCol": LABEL,
                "predictionCol": output,
            }
            metadata = {
                "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{model_type}_{output}",
                "paramMap": column_params
                | {"maxDepth": self.depth, "maxBins": BINS, "seed": self.seed}
                | params,
                "defaultParamMap": {"impurity": "variance"},
                "numFeatures": num_features,
                "numTrees": self.trees,
            }
            return json.dumps(metadata)

        forest_json = build_metadata(
            "RandomForest", numTrees=self.trees, featureSubsetStrategy="all"
        )
        tree_rows = [
            (tree, build_metadata("DecisionTree"), 1.0) for tree in range(self.trees)
        ]
        create_small_dataframe(spark, [(forest_json,)], "value string").coalesce(
            1
        ).write.text(f"{model_dir}/metadata")
        tree_metadata = create_small_dataframe(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        tree_metadata.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
        nodes.write.parquet(f"{model_dir}/data")
        return RandomForestRegressionModel.load(model_dir)


def _to_mllib_nodes(
    nodes: DataFrame, center: float, bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    """Convert nodes to MLlib's persistence schema, with consecutive IDs and values in the training data's units."""
    tree_window = Window.partitionBy("tree").orderBy("node")
    is_split = F.col("feature") >= 0
    # In breadth-first order, the n-th split node has children 2n - 1 and 2n.
    right_child = (2 * count_if(is_split).over(tree_window)).cast("int")
    padded = array_literal(
        np.concatenate(
            [np.pad(edges, (0, BINS - len(edges))) for edges in bin_edges]
        ).tolist()
    )
    threshold = when(
        is_split, array(get(padded, expr(f"int(feature * {BINS} + cut)")))
    ).otherwise(array())
    weight = F.col("weight")
    mean = expr("total / weight") + center
    variance = expr("greatest(squares / weight - pow(total / weight, 2), 0)")
    split = struct(
        F.col("feature").cast("int").alias("featureIndex"),
        threshold.alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    fields = {
        "id": row_number().over(tree_window) - 1,
        "prediction": mean,
        "impurity": variance,
        "impurityStats": array(
            weight, weight * mean, weight * (variance + mean * mean)
        ),
        "rawCount": F.col("rows").cast("long"),
        "gain": when(is_split, F.col("gain") / weight).otherwise(-1.0),
        "leftChild": when(is_split, right_child - 1).otherwise(-1),
        "rightChild": when(is_split, right_child).otherwise(-1),
        "split": split,
    }
    node = struct(*(value.alias(name) for name, value in fields.items()))
    return nodes.select(
        F.col("tree").cast("int").alias("treeID"), node.alias("nodeData")
    )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss.

    MLlib initialises the ensemble with a full-weight tree rather than the mean. Each subsequent tree adds
    `learning_rate` times its fit to the residuals.
    """

    learning_rate: float
    depth: int
    min_leaf_rows: int = 1
    trees: int = 100
    seed: int = SEED

    def fit(self, train: DataFrame, features: Sequence[str]) -> PipelineModel:
        """Train the trees. The returned pipeline adds `prediction` and can be saved like any MLlib model."""
        booster = GBTRegressor(
            featuresCol=_VECTOR,
            labelCol=LABEL,
            predictionCol=PREDICTION,
            maxIter=self.trees,
            # MLlib fits each tree to twice the residuals, so its step size is half the usual learning rate.
            stepSize=self.learning_rate / 2,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        vectors = _build_training_vectors(
            train, features, _partition_count(train, _BOOSTING_PARTITION_ROWS, 1)
        )
        return PipelineModel([_build_assembler(features), booster.fit(vectors)])


SELECTION_FOREST = Forest(trees=100, depth=15)
BOOSTED_LEAFWISE = Boosting(learning_rate=0.1, depth=5, min_leaf_rows=20)
BOOSTED_DEEP = Boosting(learning_rate=0.3, depth=6)
