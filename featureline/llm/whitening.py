"""Whitening of embeddings, fitted once on every distinct vector.

Entries become whole numbers on a fixed grid, so vectors that differ only in noise below the
grid are one. Equal vectors are grouped, and each group enters the fit with weight one, or
with its number of rows. The covariance is a matrix product over vectors that are centred
first; the centre is a whole number close to the mean, which keeps every product exact while
the entries are of ordinary size, and the small rest is taken off at the end. Each distinct
vector is then projected once, and the result is joined back to the rows that bear it.

Only sums leave the tasks: a matrix as wide as the vectors, added up by row on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.workspace import materialize

#: Entries on the grid stay within these bounds; larger ones are set to the bound.
LARGEST = 2**31
#: A component with less than this share of the largest variance counts as having none.
NO_VARIANCE = 1e-12
BATCH = 8_192


def by_space(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A batch of (space, vector, ...) by space: its number, its rows and their vectors as a matrix."""
    spaces = batch.column(0).to_numpy()
    for space in np.unique(spaces):
        rows = np.flatnonzero(spaces == space)
        yield int(space), rows, batch.column(1).take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)


def products(table: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each space, the sum over rows (space, vector, weight) of weight * [v, 1] [v, 1]'.

    ``centres`` holds what is taken off the vectors of a space before they are multiplied.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                weight = part.column(2).to_numpy().astype(float)
                for space, rows, v in by_space(part):
                    v = np.column_stack([(v - centres.get(space, 0)).astype(float), np.ones(len(v))])
                    sums[space] = sums.get(space, 0) + (v * weight[rows, None]).T @ v
        for space, total in sums.items():
            columns = [pa.array(np.full(len(total), space), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(list(total))]
            yield pa.RecordBatch.from_arrays(columns, names=["space", "line", "sums"])

    schema = "space int, line int, sums array<double>"

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(sums=[np.sum(np.stack(group["sums"]), axis=0)])

    result: dict[int, dict[int, list[float]]] = {}
    for r in table.mapInArrow(multiply, schema).groupBy("space", "line").applyInPandas(add, schema).collect():
        result.setdefault(r["space"], {})[r["line"]] = r["sums"]
    return {space: np.array([lines[i] for i in range(len(lines))]) for space, lines in result.items()}


def covariance(product: np.ndarray) -> np.ndarray:
    """The covariance, divisor n, from the products of almost centred vectors."""
    n, rest = product[-1, -1], product[-1, :-1]
    return product[:-1, :-1] / n - np.outer(rest / n, rest / n)


@dataclass
class Whitening:
    """The fit over the vectors of a space: n, sums per entry, directions and their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance, one row per vector."""
        centre = np.floor_divide(self.sums, self.n)
        rest = (self.sums - self.n * centre) / self.n
        return ((x - centre) - rest) @ (self.directions / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - sums) ** 2; None where 64 bits do not hold it."""
        apart = self.n * x - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2**62:
            return (apart**2).sum(1).tolist()
        exact = (apart.astype(object) ** 2).sum(1)
        return [v if v < 2**63 else None for v in exact]


def fit(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """A fit for each space of ``distinct`` (space, x, weight), where space is the vectors' length."""
    entries = distinct.select("space", "weight", F.posexplode("x").alias("entry", "value")).groupBy("space", "entry")
    sums: dict[int, dict[int, tuple[int, int]]] = {}
    for r in entries.agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("s")).collect():
        sums.setdefault(r["space"], {})[r["entry"]] = (r["n"], r["s"])
    totals = {space: (by[0][0], np.array([by[i][1] for i in range(space)], np.int64)) for space, by in sums.items()}
    fits = {}
    for space, product in products(distinct, {k: s // n for k, (n, s) in totals.items()}).items():
        matrix = covariance(product)
        variances, directions = np.linalg.eigh(matrix)
        order = np.argsort(-variances)[:components]
        order = order[variances[order] > NO_VARIANCE * max(variances.max(), 1e-300)]
        share = variances[order] / max(np.trace(matrix), 1e-300)
        fits[space] = Whitening(*totals[space], directions[:, order], variances[order], share)
    return fits


def whiten(
    vectors: DataFrame, components: int = 16, steps: int = 64, shift: int = 1_000_000, weighted: bool = False,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error.

    An entry c becomes the whole number x = floor(steps * c) + shift. The fit takes each
    different x vector once, or as often as it occurs if ``weighted``. ``whitened`` is the
    centred vector's coordinate along a component over its standard deviation, components
    counting from 1 by falling variance; ``explained`` is the component's share of all
    variance. ``n`` is the weight of the fit, ``deviation`` the exact sum of (n * x - S)^2
    over the entries with their sums S (null beyond 64 bits). ``identity_error`` is the
    largest difference between the whitened vectors' covariance and the identity.

    Null vectors and those with null or non-finite entries have no rows. Components without
    variance have none either, so a table whose vectors are all equal gives an empty result,
    as an empty table does. Vectors of another length are a space of their own with its own
    fit. Grid entries beyond 2^31 are set to that bound. Repeated rows and null identifiers
    are treated like any other row.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bound = F.lit(float(LARGEST))
    grid = F.transform(v, lambda c: F.floor(F.least(F.greatest(c * steps, -bound), bound)).cast("long") + shift)
    key = [F.xxhash64("x").alias("high"), F.xxhash64(F.lit(1), "x").alias("low")]
    rows = vectors.where(v.isNotNull() & finite & (F.size(v) > 0)).select(F.col(id_col).alias("id"), grid.alias("x"))
    weight = F.count(F.lit(1)) if weighted else F.max(F.lit(1)).cast("long")
    # Two hashes name a vector where its rows are found again.
    key = [F.xxhash64("x").alias("high"), F.xxhash64(F.lit(1), "x").alias("low")]
    distinct = materialize(rows.groupBy("x").agg(weight.alias("weight")).select(F.size("x").alias("space"), "x", "weight", *key), "distinct-grid-vectors")
    fits = fit(distinct, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                for space, own, x in by_space(part):
                    model = fits[space]
                    kept = [part.column(i).take(pa.array(own)) for i in (0, 2, 3, 4)]
                    lists = [pa.array(list(v), pa.list_(pa.float64())) for v in (model.apply(x), np.tile(model.explained, (len(x), 1)))]
                    numbers = [pa.array(v, pa.int64()) for v in (np.full(len(x), model.n), model.deviation(x))]
                    yield pa.RecordBatch.from_arrays(
                        [kept[0], lists[0], *kept[1:], *numbers, lists[1]],
                        names=["space", "whitened", "weight", "high", "low", "n", "deviation", "explained"],
                    )

    schema = "space int, whitened array<double>, weight long, high long, low long, n long, deviation long, explained array<double>"
    white = materialize(distinct.mapInArrow(project, schema), "whitened-vectors")
    spread = products(white.where(F.size("whitened") > 0), {})
    error = max((float(np.abs(covariance(p) - np.eye(len(p) - 1)).max()) for p in spread.values()), default=0.0)
    return (
        rows.select("id", *key)
        .join(white, ["high", "low"])
        .select("id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
        .select(
            F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), "n", "deviation",
            "part.whitened", "part.explained", F.lit(error).alias("identity_error"),
        )
    )
