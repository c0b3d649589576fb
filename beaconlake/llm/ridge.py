"""Ridge regression using normal equations aggregated across Spark partitions."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each task emits one set of equations regardless of its row count, so avoid very small tasks.
ROWS_PER_TASK = 20_000
ROWS_PER_BATCH = 1024

# Maps a record batch to a matrix of feature columns followed by target columns.
DesignMatrixFunction = Callable[[pa.RecordBatch], np.ndarray]


def compute_gram_matrices(
    examples: DataFrame,
    design: DesignMatrixFunction,
    width: int,
    folds: int = 1,
    task_rows: int = ROWS_PER_TASK,
) -> np.ndarray:
    """Compute the Gram matrix M^T M of the design matrix M for each value of the `fold` column.

    `examples` is scanned twice. At most `folds` * `width` * `width` sums are collected.
    """
    num_partitions = max(1, math.ceil(examples.count() / task_rows))
    partial_sums = examples.repartition(num_partitions).mapInArrow(
        partial(_partition_gram_matrices, design, width, folds),
        "cell bigint, value double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram_matrices = np.zeros((folds, width, width))
    gram_matrices.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return gram_matrices + np.triu(gram_matrices, 1).mT


def solve_ridge(augmented_gram: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve for the weights w, one column per target, minimizing |Xw - y|^2 + w^T `penalty` w."""
    num_features = len(penalty)
    gram = augmented_gram[:num_features, :num_features]
    moments = augmented_gram[:num_features, num_features:]
    return np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]


def _partition_gram_matrices(
    design: DesignMatrixFunction,
    width: int,
    folds: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram_matrices = np.zeros((folds, width, width))
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            rows = batch.slice(start, ROWS_PER_BATCH)
            design_matrix = design(rows)
            fold_ids = rows["fold"].to_numpy()
            for fold in range(folds):
                fold_matrix = design_matrix[fold_ids == fold]
                gram_matrices[fold] += fold_matrix.T @ fold_matrix
    flat_indices = np.flatnonzero(np.triu(gram_matrices))
    yield pa.record_batch(
        {"cell": flat_indices, "value": gram_matrices.flat[flat_indices]}
    )
