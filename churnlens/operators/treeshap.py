"""Path-dependent tree SHAP as a distributed Spark job.

For one leaf with value ``v`` whose path tests the distinct features ``P``,
let ``z_j`` be the product of child/parent cover ratios of the splits on
feature ``j`` and ``o_j`` be 1 when the row satisfies all of them.  The
path-dependent value function of the leaf is ``v * prod_j (o_j if j in S
else z_j)``, a product of terms linear in membership, so feature ``i``
receives the Shapley value

    v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt

and the base value collects ``v * prod_j z_j`` (Lundberg, Erion and Lee,
2018).  The integrand is a polynomial of degree ``|P| - 1``, so
Gauss-Legendre quadrature with ``ceil(|P| / 2)`` points is exact.

These values depend on the row only through the way it takes at each split.  Neighbouring leaves
of a tree share most of their splits.  So the values of all features, summed over a few neighbouring
leaves, are computed once for every combination of ways, and each row looks its combinations up.
Only trees with more combinations than ``TABLE_ELEMENTS`` allows are integrated for every row.

The per-leaf arrays of the model are small and shipped to each task; the
customer rows stay partitioned and are processed in Arrow batches by
``mapInPandas``, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.parallel import spread_for_cpu
from churnlens.operators.trees import LeafPaths, TreeEnsemble, leaf_paths, path_indicators
from churnlens.session import ship_package

# Elements per intermediate array; bounds the memory one batch step uses.
ELEMENT_BUDGET = 4_000_000
# Values of all combinations kept by a task (128 MB), and rows looked up at once.
TABLE_ELEMENTS = 16_000_000
LOOKUP_ROWS = 2_048
# Splits of neighbouring leaves that are looked up together; a longer path stands alone.
SHARED_SPLITS = 7


def _quadrature(depth: int) -> tuple[np.ndarray, np.ndarray]:
    points = max(1, (depth + 1) // 2)
    x, w = np.polynomial.legendre.leggauss(points)
    return (x + 1.0) / 2.0, w / 2.0


def base_value(paths: LeafPaths) -> float:
    """Expected raw score when every split follows the training cover."""
    return float((paths.value * paths.slot_z.prod(axis=1)).sum())


def _contributions(paths: LeafPaths, o: np.ndarray) -> np.ndarray:
    """(n, L, D): what each slot of each leaf adds to the SHAP values, given the indicators ``o`` of that shape."""
    t, w = _quadrature(paths.depth)
    z = paths.slot_z[None, :, :]
    delta = o - z
    integral = np.zeros_like(delta)
    for tg, wg in zip(t, w):
        f = z + tg * delta                                       # (n, L, D)
        # Product of every slot but one, from prefix and suffix products.
        pre = np.cumprod(np.concatenate([np.ones_like(f[:, :, :1]), f[:, :, :-1]], axis=2), axis=2)
        suf = np.cumprod(np.concatenate([np.ones_like(f[:, :, :1]), f[:, :, :0:-1]], axis=2),
                         axis=2)[:, :, ::-1]
        integral += wg * pre * suf
    return paths.value[None, :, None] * delta * integral


def _slot_features(paths: LeafPaths) -> np.ndarray:
    """(L, D, F): 1 where a slot belongs to a feature of the layout."""
    return (paths.slot_feat[:, :, None] == np.arange(paths.n_features)).astype(float)


def _steps(n: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))


class ContributionTable(NamedTuple):
    """SHAP values and raw score of neighbouring leaves for each combination of ways at their splits."""

    splits: np.ndarray               # (S, 3) distinct splits: feature, threshold, whether missing goes left
    groups: list[np.ndarray]         # the splits of each group of leaves
    values: list[np.ndarray]         # (2^splits, F + 1) for each group; bit b is set if split b goes left


def _neighbours(used: np.ndarray, split: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Runs of leaves with at most ``SHARED_SPLITS`` distinct splits, and those splits."""
    start, shared = 0, set()
    for leaf, (on_path, numbers) in enumerate(zip(used, split)):
        own = set(numbers[on_path].tolist())
        if leaf > start and len(shared | own) > SHARED_SPLITS:
            yield slice(start, leaf), np.array(sorted(shared), np.int64)
            start, shared = leaf, set()
        shared |= own
    if len(used):
        yield slice(start, len(used)), np.array(sorted(shared), np.int64)


def contribution_table(paths: LeafPaths) -> ContributionTable | None:
    """What the leaves add to the SHAP values and the raw score; None if there are too many combinations."""
    used = paths.split_feat >= 0
    distinct, number = np.unique(np.stack([paths.split_feat, paths.split_thr, paths.split_mgl], axis=2)[used],
                                 axis=0, return_inverse=True)
    split = np.zeros(used.shape, np.int64)
    split[used] = number.reshape(-1)
    groups = list(_neighbours(used, split))
    if sum((paths.n_features + 1) << len(shared) for _, shared in groups) > TABLE_ELEMENTS:
        return None
    features, values = _slot_features(paths), []
    for leaves, shared in groups:
        part = LeafPaths(*[a[leaves] for a in (
            paths.value, paths.split_feat, paths.split_thr, paths.split_mgl, paths.split_left, paths.split_slot,
            paths.slot_feat, paths.slot_z)], paths.n_features)
        n_leaves, depth = part.slot_feat.shape
        place, table = np.searchsorted(shared, split[leaves]), np.empty((1 << len(shared), paths.n_features + 1))
        for rows in _steps(len(table), max(1, ELEMENT_BUDGET // (n_leaves * depth))):
            ways = np.arange(len(table))[rows]
            o = np.ones((len(ways), n_leaves, depth))
            for leaf, p in zip(*np.nonzero(used[leaves])):
                o[:, leaf, part.split_slot[leaf, p]] *= (ways >> place[leaf, p] & 1) == part.split_left[leaf, p]
            table[rows, :-1] = np.einsum("nld,ldf->nf", _contributions(part, o), features[leaves])
            table[rows, -1] = o.prod(axis=2) @ part.value
        values.append(table)
    return ContributionTable(distinct, [shared for _, shared in groups], values)


def _looked_up(table: ContributionTable, x: np.ndarray) -> np.ndarray:
    """(n, F + 1): SHAP values and raw score of rows ``x``."""
    xx = np.concatenate([x, np.full((len(x), 1), np.nan)], axis=1).T
    values = xx[table.splits[:, 0].astype(int)]
    with np.errstate(invalid="ignore"):
        went_left = np.where(np.isnan(values), table.splits[:, 2:] == 1, values <= table.splits[:, 1:2])
    total = np.zeros((len(x), table.values[0].shape[1]))
    for shared, found in zip(table.groups, table.values):
        total += found.take((1 << np.arange(len(shared))) @ went_left[shared], axis=0)
    return total


def shap_matrix(paths: LeafPaths, x: np.ndarray,
                table: ContributionTable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(shap, raw) for rows ``x`` (n, F; NaN is missing): shap is (n, F), raw is (n,).

    With the leaves' :func:`contribution_table` rows are looked up, without it integrated.
    """
    n = x.shape[0]
    if table is not None and len(table.groups):
        found = np.empty((n, paths.n_features + 1))
        for rows in _steps(n, LOOKUP_ROWS):
            found[rows] = _looked_up(table, x[rows])
        return found[:, :-1], found[:, -1]
    n_leaves, depth = paths.slot_feat.shape
    features = _slot_features(paths)
    shap = np.zeros((n, paths.n_features))
    raw = np.zeros(n)
    for rows in _steps(n, max(1, ELEMENT_BUDGET // max(1, n_leaves * depth * len(_quadrature(depth)[0])))):
        o = path_indicators(paths, x[rows])                      # (m, L, D)
        raw[rows] = (o.prod(axis=2) * paths.value).sum(axis=1)
        phi = _contributions(paths, o)
        shap[rows] = phi.reshape(len(phi), -1) @ features.reshape(-1, paths.n_features)
    return shap, raw


def shap_frame(df: DataFrame, ensemble: TreeEnsemble, features: Sequence[str],
               feature_cols: Sequence[str], key_cols: Sequence[str] = ("customer_id",),
               extra_cols: Sequence[str] = ()) -> DataFrame:
    """SHAP values of ``ensemble``'s raw score for every row of ``df``.

    ``feature_cols`` are double columns of ``df`` holding the features of
    ``features`` in order (null means missing).  Returns the key and extra
    columns plus ``base_value``, ``shap`` (array in feature order) and
    ``raw_score``.
    """
    ship_package(df.sparkSession)
    features = tuple(features)
    paths = leaf_paths(ensemble, features)
    base = base_value(paths)
    keep = list(key_cols) + [c for c in extra_cols if c not in key_cols]
    src = df.select(*keep, *[F.col(c).cast("double").alias(f"_x{i}")
                             for i, c in enumerate(feature_cols)])
    key_fields = [f for f in src.schema.fields if f.name in keep]
    out_schema = T.StructType(key_fields + [
        T.StructField("base_value", T.DoubleType(), False),
        T.StructField("shap", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("raw_score", T.DoubleType(), False),
    ])
    xcols = [f"_x{i}" for i in range(len(feature_cols))]
    src = spread_for_cpu(src)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = contribution_table(paths)
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[xcols].to_numpy(dtype=float, na_value=np.nan)
            phi, raw = shap_matrix(paths, x, table)
            out = pdf[keep].copy()
            out["base_value"] = base
            out["shap"] = list(phi)
            out["raw_score"] = raw
            yield out

    return src.mapInPandas(run, out_schema)


def brute_force_shapley(paths: LeafPaths, x_row: np.ndarray) -> np.ndarray:
    """Exact Shapley values by enumerating feature subsets (for checking small models)."""
    from itertools import combinations
    from math import factorial

    n_feat = paths.n_features
    used = sorted({int(f) for f in paths.slot_feat.reshape(-1) if 0 <= f < n_feat})

    def value(subset: set[int]) -> float:
        o = path_indicators(paths, x_row[None, :])[0]           # (L, D)
        member = np.isin(paths.slot_feat, list(subset)) if subset else np.zeros_like(o, bool)
        term = np.where(member, o, paths.slot_z)
        return float((paths.value * term.prod(axis=1)).sum())

    phi = np.zeros(n_feat)
    m = len(used)
    for i in used:
        others = [j for j in used if j != i]
        for k in range(m):
            for s in combinations(others, k):
                wgt = factorial(k) * factorial(m - k - 1) / factorial(m)
                phi[i] += wgt * (value(set(s) | {i}) - value(set(s)))
    return phi
