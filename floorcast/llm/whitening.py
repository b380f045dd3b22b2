"""PCA whitening of embeddings, which makes their components uncorrelated with equal variance.

Spark aggregates the moments. Only the covariance matrix, whose size depends solely on the vector
dimension, is decomposed on the driver, and the resulting transform is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from floorcast.llm.arrays import from_lists, lengths_to_offsets, to_lists
from floorcast.llm.spectral import eigenpairs
from floorcast.llm.tasks import Columns, map_batches, slice_by_size
from floorcast.operators.frames import with_expressions
from floorcast.storage.files import FileSystemClient

MAX_WIDTH = 8192
"""Maximum vector dimension. At this size, each task holds a 512 MiB covariance matrix."""

# Components with a lower explained variance ratio contain only rounding noise.
_MIN_VARIANCE_RATIO = 1e-12
_VALUES_PER_SLICE = 1 << 20


def is_finite_vector(column: str) -> str:
    """Return a SQL predicate that is true for non-null vectors containing only finite values."""
    return f"(forall(`{column}`, entry -> abs(double(entry)) < double('inf')) IS TRUE)"


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], column: str, width: int, output_width: int = 0
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batch slices, each with a matrix of its zero-padded row vectors."""
    for batch in batches:
        row_sizes = pa.repeat(max(width, output_width) + 1, len(batch))
        for chunk in slice_by_size(batch, row_sizes, _VALUES_PER_SLICE):
            values, offsets = from_lists(chunk[column])
            matrix = np.zeros((len(chunk), width))
            matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
            yield chunk, matrix


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension `sums` and population covariance (divisor n) of a set of vectors.

    Sums are exact for integer vectors.
    """

    count: int
    sums: tuple[float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all finite vectors in two passes, centring first to keep precision.

    Each task computes the scatter matrix of its own rows and shuffles only the upper triangle.
    """
    valid_df = df.filter(is_finite_vector(column)).selectExpr(f"`{column}` AS vector")
    is_integral = isinstance(
        valid_df.schema["vector"].dataType.elementType, IntegralType
    )
    sql_type, python_type = (
        ("decimal(28, 0)", int) if is_integral else ("double", float)
    )
    exploded_df = valid_df.selectExpr(
        "posexplode(array_prepend(vector, 1Y)) AS (place, entry)"
    )
    totals_df = (
        exploded_df.selectExpr("place", f"CAST(entry AS {sql_type})")
        .groupBy("place")
        .sum("entry")
    )
    count, *sums = [python_type(total) for _, total in sorted(totals_df.collect())] or [
        0
    ]
    width = len(sums)
    if width > MAX_WIDTH:
        raise ValueError(
            f"a vector has {width} entries; at most {MAX_WIDTH} can be whitened"
        )
    mean = np.array([total / count for total in sums])

    def compute_partial_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scatter = np.zeros((width, width))
        for _, matrix in _iter_matrices(batches, "vector", width):
            matrix -= mean
            scatter += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield {"cell": flat_indices, "product": scatter.take(flat_indices)}

    products_by_cell = map_batches(
        valid_df, compute_partial_scatter, "cell int, product double"
    ).groupBy("cell")
    flat_indices, product_sums = products_by_cell.sum("product").toArrow().columns
    upper = np.zeros((width, width))
    upper.flat[flat_indices.to_numpy()] = product_sums.to_numpy() / max(count, 1)
    if not np.isfinite(upper).all():
        raise OverflowError("the squares of these vectors exceed double precision")
    return Moments(int(count), tuple(sums), upper + np.triu(upper, 1).T)


def _apply_affine_transform(
    df: DataFrame,
    column: str,
    output: str,
    weights: np.ndarray,
    subtracted: np.ndarray | float = 0.0,
    added: np.ndarray | float = 0.0,
) -> DataFrame:
    """Set `output` to `(vector - subtracted) @ weights + added`, or null for invalid vectors."""
    width, output_width = weights.shape
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (subtracted, weights, added)
    )
    valid_vector_expr = f"if({is_finite_vector(column)} AND size(`{column}`) <= {width}, `{column}`, NULL)"
    base_df = df if output == column else df.drop(output)
    validated_df = with_expressions(base_df, **{output: valid_vector_expr})

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        subtracted, weights, added = broadcast_params.value
        for chunk, matrix in _iter_matrices(batches, output, width, output_width):
            offsets = pa.array(
                lengths_to_offsets(np.full(len(chunk), output_width)), pa.int32()
            )
            values = ((matrix - subtracted) @ weights + added).ravel()
            transformed = pa.ListArray.from_arrays(
                offsets, values, mask=pc.is_null(chunk[output])
            )
            yield dict(zip(chunk.schema.names, chunk.columns)) | {output: transformed}

    output_field = StructField(output, ArrayType(DoubleType()))
    fields = [
        output_field if field.name == output else field for field in validated_df.schema
    ]
    return map_batches(validated_df, transform_batches, StructType(fields))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    Row i of `axes` is the unit eigenvector of the covariance matrix with eigenvalue `variances[i]`.
    """

    fitted_on: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.fitted_on.covariance.trace()

    def apply(
        self, df: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Centre each vector, project it onto the axes and scale to unit variance; no shuffle.

        The result is null for vectors that are invalid or longer than the fitted dimension.
        All rows and columns are preserved, except that an existing `output` column is replaced.
        """
        weights = self.axes.T / np.sqrt(self.variances)
        return _apply_affine_transform(
            df, column, output, weights, subtracted=self.fitted_on.mean
        )

    def restore(
        self, df: DataFrame, column: str = "whitened", output: str = "restored"
    ) -> DataFrame:
        """Invert `apply` without a shuffle. Variance along dropped components is not recovered.

        A truncated vector is reconstructed from its leading components, and one with more entries
        than there are components yields null. Otherwise this behaves like `apply`.
        """
        weights = self.axes * np.sqrt(self.variances)[:, None]
        return _apply_affine_transform(
            df, column, output, weights, added=self.fitted_on.mean
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that future vectors get the identical transform.

        Refitting is not equivalent, as it may rotate or reorder components. The metadata is written
        last, so a partially written directory cannot be loaded.
        """
        matrix = np.vstack([self.fitted_on.covariance, self.axes])
        matrix_rows = to_lists(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )
        matrix_table = pa.table(
            {"number": np.arange(len(matrix)), "entries": matrix_rows}
        )
        spark.createDataFrame(matrix_table).write.parquet(f"{path}/matrices")
        metadata = {
            "count": self.fitted_on.count,
            "sums": self.fitted_on.sums,
            "variances": self.variances.tolist(),
        }
        FileSystemClient(spark, path).write_json(f"{path}/whitening.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        metadata = FileSystemClient(spark, path).read_json(f"{path}/whitening.json")
        sums = tuple(metadata["sums"])
        variances = np.array(metadata["variances"])
        matrix_table = (
            spark.read.parquet(f"{path}/matrices").toArrow().sort_by("number")
        )
        matrix = from_lists(matrix_table["entries"])[0].reshape(
            len(matrix_table), len(sums)
        )
        covariance, axes = np.split(matrix, [len(sums)])
        return cls(Moments(metadata["count"], sums, covariance), axes, variances)


def fit_whitening(
    df: DataFrame, num_components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top `num_components` principal components (all by default), without sampling.

    Zero-variance components cannot be whitened and are dropped, so fewer than two distinct vectors
    yield no components. Components with equal variance form an arbitrary orthonormal basis of their
    eigenspace. Vectors that are null or contain a null or non-finite entry are ignored, shorter
    ones are zero-padded, and duplicates count once per occurrence. `df` is scanned twice.
    """
    moments = compute_moments(df, column)
    min_variance = _MIN_VARIANCE_RATIO * moments.covariance.trace()
    significant_pairs = takewhile(
        lambda pair: pair[0] > min_variance, eigenpairs(moments.covariance)
    )
    top_pairs = list(islice(significant_pairs, num_components))
    axes = np.array([axis for _, axis in top_pairs]).reshape(
        len(top_pairs), len(moments.sums)
    )
    return Whitening(moments, axes, np.array([variance for variance, _ in top_pairs]))


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the whitening error, measured as the largest entry of |covariance - identity|."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
