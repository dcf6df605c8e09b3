"""Whiten embeddings: project them on their principal components, each scaled to a variance of one.

Vectors hold whole numbers, so their sums are exact and the result does not depend on
how the rows are dealt. The centred rows form a distributed block matrix; its transpose
times itself is the scatter matrix, which is only as large as the vectors are long. That
one is decomposed locally, and the rows are multiplied by the resulting whitening matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import written
from reelstat.operators.ranking import global_row_number

BLOCK = 1024  # rows and columns of a matrix block
NEGLIGIBLE = 1e-12  # of the total variance; a component below that is rounding noise
WHITENED = ("component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def on_grid(vector: str, steps: int, shift: int) -> Column:
    """The entries of a vector in whole steps of ``1 / steps``, moved up by ``shift``."""
    return F.transform(vector, lambda c: F.floor(steps * c.cast("double")) + F.lit(shift).cast("long"))


def complete(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def _scatter(centred: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of a matrix times itself; ``tasks`` parts of the rows are added up apart."""
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def _as_blocks(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    parts = [((i // BLOCK, 0), Matrices.dense(len(p), p.shape[1], p.ravel(order="F").tolist()))
             for i in range(0, len(matrix), BLOCK) for p in [matrix[i:i + BLOCK]]]
    return BlockMatrix(spark.sparkContext.parallelize(parts, 1), BLOCK, BLOCK, *matrix.shape)


def _identity_error(projected: DataFrame, size: int) -> float:
    """The largest difference between the covariance of the projected rows and the identity."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = projected.agg(*[F.covar_pop(F.col("projected")[i], F.col("projected")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(df: DataFrame, row_id: str, vector: str, components: int = 8) -> DataFrame:
    """One row for each row of ``df`` and component: ``row_id``, and the columns of WHITENED.

    ``vector`` is an array of whole numbers, of one length in all rows; rows where it is
    null or empty, or holds a null, are left out. Components are numbered from 1 by
    falling variance, and those without any variance are left out: none is left if all
    rows are equal. ``n`` counts the rows; ``deviation`` is the squared distance from
    the mean, times n squared, exactly; ``whitened`` is the projection over the
    component's standard deviation; ``explained`` is the component's share of all
    variance; ``identity_error`` tells how far the covariance of ``whitened`` is from the
    identity. Repeated rows and null ids count as rows of their own. Other columns of
    ``df`` are ignored.
    """
    spark = df.sparkSession
    given = df.select(F.col(row_id).alias("row_id"), F.col(vector).cast("array<long>").alias("x"))
    rows = written(global_row_number(given.where(complete("x")), [F.col("row_id"), F.col("x")], "place"), "vectors")
    sums = rows.select(F.posexplode("x").alias("at", "entry")).groupBy("at").agg(
        F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("at").collect()  # one row per dimension
    result = f"{row_id} {dict(df.dtypes)[row_id]}, {WHITENED}"
    if not sums:
        return spark.createDataFrame([], result)
    n = sums[0].n
    if any(s.n != n for s in sums):
        raise ValueError("the vectors differ in length")
    # n times the distance from the mean is a whole number in every dimension.
    totals = F.array(*[F.lit(s.total).cast("long") for s in sums])
    apart = written(rows.select("row_id", "place", F.zip_with("x", totals, lambda x, s: x * F.lit(n).cast("long") - s).alias("apart")),
                    "centred-vectors")
    centred = apart.select((F.col("place") - 1).alias("index"), array_to_vector(
        F.transform("apart", lambda a: a.cast("double") / float(n))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(sums)).toBlockMatrix(BLOCK, BLOCK)
    covariance = _scatter(matrix, int(spark.conf.get("spark.sql.shuffle.partitions"))) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    largest = [i for i in np.argsort(-variances)[:components] if variances[i] > NEGLIGIBLE * np.trace(covariance)]
    if not largest:
        return spark.createDataFrame([], result)
    whitening = directions[:, largest] / np.sqrt(variances[largest])
    product = matrix.multiply(_as_blocks(spark, whitening)).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    projected = written(MLUtils.convertVectorColumnsToML(found, "vector").select(
        (F.col("index") + 1).alias("place"), vector_to_array("vector").alias("projected")), "whitened-vectors")
    error = _identity_error(projected, len(largest))
    shares = F.array(*[F.lit(float(variances[i] / np.trace(covariance))) for i in largest])
    squares = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"),
                          lambda total, a: (total + a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)"))
    return (apart.select("row_id", "place", squares.alias("deviation")).join(projected, "place")
            .select("row_id", "deviation", F.posexplode("projected").alias("at", "whitened"))
            .select(F.col("row_id").alias(row_id), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings, whose entries are first put on a grid of 1024 steps a unit."""
    given = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(complete("embedding"))
    found = whiten(given.select("vec_id", on_grid("embedding", 1024, 100_000).alias("steps")), "vec_id", "steps")
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
