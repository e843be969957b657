"""Longest common subsequence length, the core of the name similarity score.

Bit-parallel formulation: the dynamic-programming row of the first string is one bit vector and
every character of the second string updates it with three word operations. Within a Spark task
a whole Arrow batch of pairs is processed at once with numpy (one 64-bit word per pair); pairs
with a string longer than 64 characters use Python's unbounded integers instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

WORD = 64


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of `a` and `b` (in characters)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _codes(strings: list[str], width: int) -> np.ndarray:
    """Code points of each string, zero-padded to `width` columns."""
    if width == 0:
        return np.zeros((len(strings), 0), dtype=np.uint32)
    arr = np.array(strings, dtype=f"<U{width}")
    return arr.view(np.uint32).reshape(len(strings), width)


def _dense_ids(ca: np.ndarray, cb: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Map code points to dense ids 0..size-1 (a lookup table for the usual small code range)."""
    top = int(max(ca.max(initial=0), cb.max(initial=0)))
    if top < 1 << 17:
        present = np.zeros(top + 1, dtype=bool)
        present[ca] = True
        present[cb] = True
        table = np.cumsum(present) - 1
        return table[ca], table[cb], int(present.sum())
    alphabet, inverse = np.unique(np.concatenate([ca.ravel(), cb.ravel()]), return_inverse=True)
    return inverse[: ca.size].reshape(ca.shape), inverse[ca.size:].reshape(cb.shape), alphabet.size


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """LCS lengths of many pairs of non-null strings, vectorised over the pairs."""
    n = len(a)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return out
    la = np.fromiter((len(x) for x in a), dtype=np.int64, count=n)
    lb = np.fromiter((len(x) for x in b), dtype=np.int64, count=n)
    long_pairs = (la > WORD) | (lb > WORD)
    for i in np.flatnonzero(long_pairs):
        out[i] = lcs_length(a[i], b[i])
    idx = np.flatnonzero(~long_pairs)
    if idx.size == 0:
        return out
    sa = [a[i] for i in idx]
    sb = [b[i] for i in idx]
    la_s, lb_s = la[idx], lb[idx]
    wa, wb = int(la_s.max()), int(lb_s.max())
    ca, cb = _codes(sa, wa), _codes(sb, wb)
    ia, ib, size = _dense_ids(ca, cb)
    m = idx.size
    rows = np.arange(m)
    masks = np.zeros((m, size), dtype=np.uint64)
    for i in range(wa):
        live = np.flatnonzero(i < la_s)
        # at a fixed position every row is updated once, so a plain fancy-index update is exact
        masks[live, ia[live, i]] |= np.uint64(1) << np.uint64(i)
    full = np.where(la_s >= WORD, np.uint64(0xFFFFFFFFFFFFFFFF),
                    (np.uint64(1) << la_s.astype(np.uint64)) - np.uint64(1))
    v = full.copy()
    for j in range(wb):
        live = j < lb_s
        mj = np.where(live, masks[rows, ib[:, j]], np.uint64(0))
        u = v & mj
        v = ((v + u) | (v - u)) & full
    out[idx] = la_s - np.bitwise_count(v).astype(np.int64)
    return out


@F.pandas_udf(IntegerType())
def lcs_length_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched LCS length of two string columns (null in, null out)."""
    present = a.notna() & b.notna()
    out = pd.Series(pd.NA, index=a.index, dtype="Int32")
    if present.any():
        vals = lcs_lengths(a[present].tolist(), b[present].tolist())
        out[present] = vals.astype("int32")
    return out
