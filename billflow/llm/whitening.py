"""Whitening embeddings by the covariance of their distinct vectors.

Entries are first put on a grid, so copies that differ by noise become equal vectors. Equal vectors are grouped, and
a vector weighs as much as it has copies or, so that copies don't bend the space, one:

1. Vectors are grouped by a 128-bit digest; partial aggregation leaves one row of a frequent vector for each task.
2. The mean comes from whole sums. Vectors are centred at its whole part before they are multiplied, which keeps every
   sum a whole number that a double holds exactly; the fraction left is taken off the finished matrix. So the
   covariance doesn't depend on the order in which tasks end.
3. Its eigenvectors turn and scale each distinct vector once; rows get their vector's result by a join.

Only sums and one matrix, both of the size of the dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import scan
from billflow.session import new_run_dir
from billflow.sources.tables import read_table

#: Grid steps per unit, and what is added to make entries positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Entries beyond this number of grid steps count as this many.
FARTHEST = float(1 << 40)
#: Components with less than this share of the variance are noise of the arithmetic and left out.
LEAST_SHARE = 1e-12


def on_grid(entry: Column) -> Column:
    return F.floor(F.greatest(F.least(entry.cast("double") * STEPS, F.lit(FARTHEST)), F.lit(-FARTHEST))) + SHIFT


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))
    return vector.isNotNull() & F.forall(vector, entry_ok)


def matrix(column: pa.Array, width: int, fill: float) -> np.ndarray:
    """Vectors as rows; short ones are continued with ``fill``."""
    lengths = np.asarray(column.value_lengths())
    out = np.full((len(column), width), fill)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, scan.spread(np.zeros(len(lengths), np.int64), lengths)[0]] = column.flatten().to_numpy()
    return out


class Fit(NamedTuple):
    """Number and sums of the fitted vectors, and their components: a column of ``turn`` each, by falling variance."""

    n: int
    sums: np.ndarray  # whole numbers, as Python integers
    variances: np.ndarray
    turn: np.ndarray
    total_variance: float

    @property
    def middle(self) -> np.ndarray:
        """The whole part of the mean."""
        return np.array([s // self.n for s in self.sums], float)

    @property
    def rest(self) -> np.ndarray:
        return np.array([s % self.n / self.n for s in self.sums])


def products(vectors: DataFrame, width: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over rows (weight, vector) of weight x vector x vector transposed, as a matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in scan.portions(batches):
            x = centred(batch.column("vector"))
            total += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    sums = vectors.select("weight", "vector").mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    i, j, value = (column.to_numpy() for column in sums.toArrow().columns)
    out = np.zeros((width, width))
    out[i, j] = out[j, i] = value
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Mean and leading components of rows (weight, vector), vectors on the grid; nothing for an empty table."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            weight = batch.column("weight").to_numpy()
            sums = (matrix(batch.column("vector"), width, SHIFT).astype(np.int64) * weight[:, None]).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width)), pa.array(np.append(weight.sum(), sums))], ["i", "value"])

    sums = dict(vectors.mapInArrow(add_up, "i long, value long").groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    found = Fit(int(sums[-1]), np.array([int(sums[i]) for i in range(width)], object), np.zeros(0), np.zeros((width, 0)), 0.0)
    middle, rest = found.middle, found.rest
    covariance = products(vectors, width, lambda column: matrix(column, width, SHIFT) - middle) / found.n - np.outer(rest, rest)
    variances, turn = np.linalg.eigh(covariance)
    variances, turn = variances[::-1][:components], turn[:, ::-1][:, :components]
    turn = turn * np.sign(turn[np.abs(turn).argmax(0), np.arange(turn.shape[1])])  # the largest entry is positive
    total = float(np.trace(covariance))
    kept = variances > total * LEAST_SHARE
    return found._replace(variances=variances[kept], turn=turn[:, kept], total_variance=total)


def deviation(found: Fit, x: np.ndarray) -> np.ndarray:
    """Sum over dimensions of (n x - sums) squared, exact, or -1 where that exceeds 64 bits.

    ``x`` holds whole numbers from the middle. Products wrap around, which leaves a sum that fits right.
    """
    offset = np.array([s % found.n for s in found.sums], np.int64)
    rough = ((x * found.n - offset.astype(float)) ** 2).sum(1)
    with np.errstate(over="ignore"):
        exact = ((x.astype(np.int64) * np.int64(found.n) - offset) ** 2).sum(1)
    return np.where(rough < 9.2e18, exact, -1)


def whiten(
    embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, by_copies: bool = False
) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) of each row with a usable vector.

    ``whitened`` holds a number for each component, of mean 0 and variance 1 over the fitted vectors, and ``explained``
    the components' shares of the variance. The fit takes each distinct vector once, or ``by_copies`` as often as it
    stands in the table. ``deviation`` is the squared distance from the mean times n squared, missing beyond 64 bits.
    Rows whose vector is missing or has missing or non-finite entries are left out; shorter vectors are continued with zeros.
    Repeated rows stay. An empty table, or one with a single distinct vector, has no components to show.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "whitening")
    gridded = embeddings.where(usable(F.col(vector))).select(F.col(id).alias("id"), F.transform(vector, on_grid).alias("vector"))
    digest = [F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")]
    rows = gridded.select("id", "vector", *digest)
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    rows.groupBy("low", "high").agg(weight.alias("weight"), F.any_value("vector").alias("vector")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    kind = embeddings.schema[id].dataType.simpleString()
    found = fit(vectors, components)
    if found is None or not len(found.variances):
        return spark.createDataFrame(
            [], f"id {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        )
    width, middle, rest, scaled = len(found.sums), found.middle, found.rest, found.turn / np.sqrt(found.variances)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            x = matrix(batch.column("vector"), width, SHIFT) - middle
            far, white = deviation(found, x), (x - rest) @ scaled
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("low", "high", "weight")), pa.array(far, mask=far < 0), pa.ListArray.from_arrays(offsets, white.ravel())],
                ["low", "high", "weight", "deviation", "vector"],
            )

    vectors.mapInArrow(turn, "low long, high long, weight long, deviation long, vector array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    size = len(found.variances)
    spread = products(whitened, size, lambda column: matrix(column, size, 0.0)) / found.n
    return (
        rows.select("id", "low", "high").join(whitened, ["low", "high"])
        .select(
            "id", F.lit(found.n).cast("long").alias("n"), "deviation", F.col("vector").alias("whitened"),
            F.lit((found.variances / found.total_variance).tolist()).alias("explained"),
            F.lit(float(np.abs(spread - np.eye(size)).max())).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each embedding and component, whitened by the covariance of the distinct vectors."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    numbered = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return numbered.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"), "identity_error",
    )
