"""Least squares per series by tall-skinny QR.

Each batch of a series' rows is reduced to the small triangular factor R of
its QR decomposition; the factors of all batches are stacked and reduced again
per series.  The singular values of the final R equal those of the whole design
matrix, so the minimum-norm solution and the numerical rank match a direct SVD
of the data while no task ever holds more than one batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Singular values below this fraction of the largest count as zero.
RCOND = 1e-10
# Rows that are decomposed together.
CHUNK = 64


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def stacked_factors(a: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """R factor of the rows of each group, and the group that each returned row belongs to.

    Groups are cut into chunks of at most ``CHUNK`` rows, which are decomposed together, until every
    group has one chunk.  Rows of zeros fill the chunks up; they don't change a factor.
    """
    while True:
        order = np.argsort(group, kind="stable")
        a, group = a[order], group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        chunk = np.cumsum(place % CHUNK == 0) - 1
        owner = group[place % CHUNK == 0]
        height = max(min(CHUNK, place.max() + 1), a.shape[1])
        full = np.zeros((len(owner), height, a.shape[1]))
        full[chunk, place % CHUNK] = a
        r = np.linalg.qr(full, mode="r")
        a, group = r.reshape(-1, a.shape[1]), np.repeat(owner, a.shape[1])
        if len(np.unique(owner)) == len(owner):
            return a, group


def block_factors(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """R factors of the matrix ``[columns]`` per key, a few rows for each batch of rows that has the key.

    Each task reduces its rows where they lie, batch by batch, so the rows themselves are never
    shuffled; stack a key's factors and reduce them again for the factor of all its rows.
    """
    keys, columns = list(keys), list(columns)
    schema = T.StructType([*_key_fields(df, keys), T.StructField("r", T.ArrayType(T.DoubleType()))])

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
                first = np.unique(group, return_index=True)[1]
                r, owner = stacked_factors(pdf[columns].to_numpy(dtype=np.float64), group)
                used = r.any(axis=1)
                used[:: len(columns)] = True  # a key whose rows are all zero keeps one of them
                out = pdf[keys].iloc[first[owner[used]]].reset_index(drop=True)
                yield out.assign(r=list(r[used]))

    return df.select(*keys, *columns).mapInPandas(reduce_batches, schema)


def solve_min_norm(r_rows: np.ndarray, n_x: int, rcond: float = RCOND) -> tuple[np.ndarray, int]:
    """Minimum-norm least-squares coefficients and rank from stacked R rows."""
    if len(r_rows) == 0:
        return np.zeros(n_x), 0
    r = np.linalg.qr(r_rows, mode="r")
    r11 = np.zeros((n_x, n_x))
    rhs = np.zeros(n_x)
    m = min(len(r), n_x)
    r11[:m, :] = r[:m, :n_x]
    rhs[:m] = r[:m, n_x]
    u, s, vt = np.linalg.svd(r11)
    if s.size == 0 or s[0] == 0:
        return np.zeros(n_x), 0
    keep = s > rcond * s[0]
    rank = int(keep.sum())
    coef = vt[keep].T @ ((u[:, keep].T @ rhs) / s[keep])
    return coef, rank


def solve_all_min_norm(rows: np.ndarray, group: np.ndarray, n_x: int, rcond: float = RCOND) -> tuple[np.ndarray, np.ndarray]:
    """``solve_min_norm`` for the rows of every group at once; the groups are numbered from 0 without gaps."""
    r = stacked_factors(rows, group)[0].reshape(-1, n_x + 1, n_x + 1)
    u, s, vt = np.linalg.svd(r[:, :n_x, :n_x])
    keep = s > rcond * s[:, :1]
    along = np.einsum("gij,gi->gj", u, r[:, :n_x, n_x])
    weights = np.divide(along, s, out=np.zeros_like(s), where=keep)
    return np.einsum("gji,gj->gi", vt, weights), keep.sum(axis=1)


def fit_min_norm(
    df: DataFrame,
    keys: Sequence[str],
    x_columns: Sequence[str],
    y_column: str,
    rcond: float = RCOND,
) -> DataFrame:
    """Per key: ``coef`` (minimum norm) and ``rank`` of ``y ~ x`` without intercept."""
    keys = list(keys)
    n_x = len(x_columns)
    factors = block_factors(df, keys, [*x_columns, y_column])
    schema = T.StructType(
        [
            *_key_fields(df, keys),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
            T.StructField("rank", T.IntegerType()),
        ]
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                rows = np.concatenate(pdf["r"].to_list()).reshape(-1, n_x + 1)
                group = np.repeat(np.arange(len(pdf)), pdf["r"].str.len() // (n_x + 1))
                coef, rank = solve_all_min_norm(rows, group, n_x, rcond)
                yield pdf[keys].assign(coef=list(coef), rank=rank)

    # A key has a few factors, and many keys are solved together.
    stacked = factors.groupBy(*keys).agg(F.flatten(F.collect_list("r")).alias("r"))
    return stacked.mapInPandas(solve, schema)
