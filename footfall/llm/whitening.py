"""Whiten embeddings: uncorrelated components of unit variance, fitted on distinct vectors.

Vectors are first rounded to whole steps, so that equal ones can be grouped.  The
covariance is fitted on each distinct vector, weighted by one or by its number of rows,
and each distinct vector is whitened once and joined back to its rows.  A vector that
very many rows share thus costs one product, and partial counts keep its rows in place.

The driver gets one number per pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import stored

STEPS = 256          # per unit of the embedding
_HALF = 2**32


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The whole-number vectors of a batch, a row each."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), 8, size)
    folded = np.ascontiguousarray(data.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
    return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)


def packed(vectors: np.ndarray) -> pa.Array:
    """The inverse of ``matrix``: small numbers leave long runs of zeros, which compress well."""
    folded = ((vectors << 1) ^ (vectors >> 63)).view(np.uint8).reshape(*vectors.shape, 8)
    return pa.array([row.tobytes() for row in folded.transpose(0, 2, 1)], pa.binary())


def whole_vectors(rows: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps, of rows whose vector has finite entries only."""
    def round_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch[vector]), 0).to_numpy(zero_copy_only=False)
            entries = pc.fill_null(batch[vector].flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            of_row = np.repeat(np.arange(len(lengths)), lengths)
            at = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            good = batch[vector].is_valid().to_numpy(zero_copy_only=False)
            good[of_row[~np.isfinite(entries)]] = False
            x = np.zeros((len(lengths), size), np.int64)
            inside = good[of_row]
            # Numbers beyond 64 bits become the largest or smallest of these.
            steps = np.floor(STEPS * entries[inside])
            x[of_row[inside], at[inside]] = np.where(steps >= 2.0**63, 2**63 - 1, np.clip(steps, -2.0**63, 2.0**63 - 1024).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch[key].filter(pa.array(good)), packed(x[good])], [key, "x"])

    types = dict(rows.dtypes)
    return rows.select(key, vector).mapInArrow(round_down, f"`{key}` {types[key]}, x binary")


def totals(distinct: DataFrame, size: int) -> tuple[int, list[int]]:
    """The sum of all weights and the exact weighted sum of each dimension."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch["weight"].to_numpy()
            # In halves of 32 bits, so that no sum of a batch leaves 64 bits.
            x = matrix(batch["x"], size)
            parts = [weight, *(x >> 32).T * weight, *(x & (_HALF - 1)).T * weight]
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(parts)), pa.int32()),
                                              "part": pa.array([int(p.sum()) for p in parts], pa.int64())})

    found = (distinct.select("x", "weight").mapInArrow(add_up, "at int, part long")
             .groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect())   # 2 * size + 1 rows
    sums = {at: int(total) for at, total in found}
    return sums.get(0, 0), [sums.get(1 + i, 0) * _HALF + sums.get(1 + size + i, 0) for i in range(size)]


def covariance(rows: DataFrame, read, mean: np.ndarray, weight: int) -> np.ndarray:
    """The weighted covariance of the vectors that ``read`` takes from each batch, centred before multiplying."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = read(batch) - mean
            held += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(held.size), pa.int32()), "part": held.ravel()})

    found = rows.mapInArrow(multiply, "at int, part double").groupBy("at").agg(F.sum("part")).collect()   # size ** 2 rows
    total = np.zeros(len(mean) ** 2)
    for at, part in found:
        total[at] = part
    return total.reshape(len(mean), -1) / max(weight, 1)


def components(spread: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors, whose largest entry is positive."""
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    # What rounding leaves of a component without variance counts as none.
    return np.where(values > len(spread) * np.finfo(float).eps * max(values[0], 0), values, 0), vectors * signs


def whitened(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 4,
             by_rows: bool = False) -> DataFrame:
    """Every row's vector along the ``most`` components with the largest variance, each scaled to variance 1.

    Rows whose vector is null or has a null or non-finite entry are left out; shorter
    vectors count as padded with zeros.  Entries are rounded down to 1/256.  The fit takes
    each distinct vector once, or with ``by_rows`` as often as it has rows.  Returns per row
    and component: ``key``; ``component`` from 1; ``n``, the vectors fitted; ``deviation``,
    the squared distance of n times the vector from the sum of all, exact (null beyond 64
    bits); ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, the largest difference between the covariance of the whitened vectors
    and the identity.  A component without variance has null for ``whitened``, and no
    variance at all null for ``explained``.  Repeated rows are returned each; other columns
    are ignored; an empty input gives an empty result.
    """
    size = rows.agg(F.max(F.size(vector))).first()[0] or 0
    size = max(size, 1)
    vectors = whole_vectors(rows, key, vector, size)
    distinct = vectors.groupBy("x").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = stored(distinct.select("x", (F.col("n_rows") if by_rows else F.lit(1).cast("long")).alias("weight")), "whitening")
    n, sums = totals(distinct, size)
    mean = np.array([s / max(n, 1) for s in sums])
    spread = covariance(distinct, lambda batch: matrix(batch["x"], size), mean, n)
    values, axes = components(spread, most)
    scale = np.divide(1, np.sqrt(values), out=np.zeros(len(values)), where=values > 0)
    # Arithmetic on 64 bits wraps around, so a result that fits is right even where n times x does not.
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], size)
            white = (x - mean) @ axes * scale
            fits = ((n * (x - mean)) ** 2).sum(axis=1) < 2.0**63
            far = np.int64(n) * x - wrapped
            yield pa.RecordBatch.from_arrays([
                batch["x"], batch["weight"], pa.array((far * far).sum(axis=1), mask=~fits),
                pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(values), pa.int32()), pa.array(white.ravel()))],
                ["x", "weight", "deviation", "white"])

    white = stored(distinct.mapInArrow(project, "x binary, weight long, deviation long, white array<double>"), "whitening")
    centre = np.array(white.agg(*[F.sum(F.col("white")[i] * F.col("weight")) / max(n, 1) for i in range(len(values))]).first(), float)
    found = covariance(white, lambda batch: batch["white"].flatten().to_numpy().reshape(batch.num_rows, -1), np.nan_to_num(centre), n)
    real = values > 0
    error = float(np.abs(found - np.eye(len(values)))[np.ix_(real, real)].max(initial=0))
    trace = float(np.trace(spread))
    shares = F.array(*[F.lit(float(v / trace) if trace > 0 else None).cast("double") for v in values])
    component = F.posexplode(F.transform("white", lambda value, i: F.when(F.array(*map(F.lit, real.tolist()))[i], value)))
    return (vectors.join(white, "x").select(key, "deviation", component.alias("at", "whitened"))
            .select(key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
