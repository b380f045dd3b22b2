"""Reproduce the row and feature sampling of MLlib's boosted trees for a given seed.

Trials are fitted outside MLlib and must see the same samples to be representative of the final
model. All sampling uses Spark's own random number generators.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession

from floorcast.functions.sql import array_of
from floorcast.modeling.boosting import Hyperparameters


def sample_for_quantiles(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows MLlib uses for bin edges. `DataFrame.sample` would select different rows."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    derived_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, derived_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def row_sampling_expr(seed: int, tree_count: int) -> str:
    """Return a SQL array expression with one random number per tree.

    A tree uses a row if its number is below the tree's subsample rate.
    """
    return array_of(f"rand({seed + tree_idx + 1})" for tree_idx in range(tree_count))


@lru_cache(maxsize=32)
def _make_feature_sampler(
    spark: SparkSession, features: int, size: int
) -> Callable[[int], list[int]]:
    """Return a function mapping a node's seed to its features, cached because folds reuse seeds."""
    jvm = spark._jvm
    reservoir_sample = (
        jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    )
    indices = jvm.PythonUtils.toSeq(list(range(features)))
    int_class_tag = jvm.scala.reflect.ClassTag.Int()
    array_to_string = jvm.java.util.Arrays.toString

    @lru_cache(maxsize=1 << 12)
    def sample_features(seed: int) -> list[int]:
        return json.loads(
            array_to_string(
                reservoir_sample(indices.iterator(), size, seed, int_class_tag)._1()
            )
        )

    return sample_features


def sample_node_features(
    spark: SparkSession, params: Hyperparameters, tree_idx: int, features: int
) -> Iterator[Sequence[int]]:
    """Return an iterator over the candidate split features for each successive node of a tree."""
    subset_size = math.ceil(params.feature_share * features)
    if subset_size == features:
        return repeat(range(features))
    node_seed_rng = getattr(spark._jvm, "java.util.Random")(params.seed + tree_idx)
    return map(
        _make_feature_sampler(spark, features, subset_size),
        iter(node_seed_rng.nextLong, None),
    )
