"""Tree ensembles stored as node tables, and scoring them on Spark.

A node table has one row per node: ``tree_id``, ``node_id`` (root 0),
``feature``, ``threshold``, ``missing_goes_left``, ``left_child``,
``right_child``, ``cover``, ``gain``, ``leaf_value`` and ``tree_weight``.
A row goes left when its value is at most the threshold and a null value
follows ``missing_goes_left``.  The raw score is the sum over trees of
``tree_weight * leaf_value`` at the reached leaf.

The model is small and its size does not grow with the data, so it is read
to the Spark driver once (with a size check) and packed into dense arrays.
Scoring is a scalar pandas UDF over the feature columns only: Arrow batches
of rows walk every tree of every model level by level in numpy, the other
columns never leave the JVM, and no shuffle is needed.

(An ensemble compiled into one ``CASE WHEN`` per tree is exact too, and
:func:`raw_score_column` builds it, but for tens of trees the generated code
passes the JVM's 64 KB method limit and Spark falls back to interpreted
evaluation, which measured over 20 times slower than the UDF.)
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from churnlens.session import ship_package

# Largest node table accepted; real ensembles here have a few thousand nodes.
MAX_NODES = 2_000_000
# Deepest path accepted; a deeper one means the child links form a cycle.
MAX_TREE_DEPTH = 64

NODE_COLUMNS = ("tree_id", "node_id", "feature", "threshold", "missing_goes_left",
                "left_child", "right_child", "cover", "gain", "leaf_value", "tree_weight")


@dataclass
class TreeEnsemble:
    """A tree ensemble as plain arrays, with the link from raw score to probability."""

    nodes: pd.DataFrame
    link: str = "logistic"          # 'logistic' (boosted log-odds) or 'identity' (forest average)
    features: tuple[str, ...] = ()  # feature layout the ensemble was fitted on
    trees: dict[int, dict[int, dict]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        nodes = (self.nodes.drop_duplicates(subset=["tree_id", "node_id"])
                 .sort_values(["tree_id", "node_id"]).reset_index(drop=True))
        self.nodes = nodes
        trees: dict[int, dict[int, dict]] = {}
        for rec in nodes.to_dict("records"):
            trees.setdefault(int(rec["tree_id"]), {})[int(rec["node_id"])] = _clean_node(rec)
        self.trees = trees

    @staticmethod
    def is_leaf(rec: dict) -> bool:
        """A node is a leaf when it has no child at all."""
        return rec["left_child"] is None and rec["right_child"] is None

    @staticmethod
    def root(tree: dict[int, dict]) -> dict:
        """The root node, or an empty leaf when the tree has none."""
        return tree.get(0) or _empty_leaf(0.0, 0.0)

    @staticmethod
    def child(tree: dict[int, dict], rec: dict, left: bool) -> dict:
        """A split's child; a missing child is an empty leaf holding the rest of the cover."""
        cid = rec["left_child"] if left else rec["right_child"]
        if cid is not None and cid in tree:
            return tree[cid]
        other = rec["right_child"] if left else rec["left_child"]
        sibling = tree[other]["cover"] if other is not None and other in tree else 0.0
        return _empty_leaf(max(rec["cover"] - sibling, 0.0), rec["tree_weight"])

    def split_features(self) -> list[str]:
        feats = self.nodes["feature"].dropna().unique().tolist()
        return sorted(feats)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or pd.isna(v)


def _clean_node(rec: dict) -> dict:
    """One node with nulls resolved: unknown feature or threshold reads as missing or not-left,
    an unknown missing direction means right, an empty leaf value is 0."""
    def num(v, default=math.nan):
        return default if _missing(v) else float(v)

    def ref(v):
        return None if _missing(v) else int(v)

    return {"tree_id": int(rec["tree_id"]), "node_id": int(rec["node_id"]),
            "feature": None if _missing(rec.get("feature")) else str(rec["feature"]),
            "threshold": num(rec.get("threshold")),
            "missing_goes_left": False if _missing(rec.get("missing_goes_left"))
            else bool(rec["missing_goes_left"]),
            "left_child": ref(rec.get("left_child")), "right_child": ref(rec.get("right_child")),
            "cover": num(rec.get("cover"), 0.0), "gain": num(rec.get("gain")),
            "leaf_value": num(rec.get("leaf_value"), 0.0),
            "tree_weight": num(rec.get("tree_weight"), 0.0)}


def _empty_leaf(cover: float, weight: float) -> dict:
    return {"tree_id": -1, "node_id": -1, "feature": None, "threshold": math.nan,
            "missing_goes_left": False, "left_child": None, "right_child": None,
            "cover": cover, "gain": math.nan, "leaf_value": 0.0, "tree_weight": weight}


def ensembles_from_table(trees: DataFrame, links: dict[str, str],
                         features: tuple[str, ...] = ()) -> dict[str, TreeEnsemble]:
    """Several models of one node table, read to the driver in a single size-checked pass."""
    wanted = trees.where(F.col("model_name").isin(*links))
    n = wanted.limit(MAX_NODES + 1).count()
    if n > MAX_NODES:
        raise ValueError(f"node table has more than {MAX_NODES} nodes")
    pdf = wanted.select("model_name", *NODE_COLUMNS).toPandas()
    out = {}
    for name, link in links.items():
        part = pdf[pdf["model_name"] == name].drop(columns="model_name")
        if part.empty:
            raise ValueError(f"no tree nodes for model {name!r}")
        out[name] = TreeEnsemble(part.reset_index(drop=True), link=link, features=features)
    return out


def ensemble_from_table(trees: DataFrame, model_name: str | None = None,
                        link: str = "logistic", features: tuple[str, ...] = ()) -> TreeEnsemble:
    """Read one model of a node table to the driver, checking its size first."""
    df = trees if model_name is None else trees.where(F.col("model_name") == model_name)
    n = df.limit(MAX_NODES + 1).count()
    if n == 0:
        raise ValueError(f"no tree nodes for model {model_name!r}")
    if n > MAX_NODES:
        raise ValueError(f"model {model_name!r} has more than {MAX_NODES} nodes")
    pdf = df.select(*NODE_COLUMNS).toPandas()
    return TreeEnsemble(pdf, link=link, features=features)


def _split_test(x: Column, threshold: float, missing_left: bool, left: bool) -> Column:
    """Condition for a row to take the ``left`` (or right) branch of one split."""
    thr = F.lit(threshold)
    if left:
        return (x.isNull() | (x <= thr)) if missing_left else (x <= thr)
    return (x > thr) if missing_left else (x.isNull() | (x > thr))


def tree_column(tree: dict[int, dict], feats: dict[str, Column]) -> Column:
    """One tree as a single multi-branch CASE WHEN: one branch per leaf.

    Each branch tests the conjunction of the splits on the leaf's path.  The
    branches are mutually exclusive, so the last leaf is the ELSE.  A flat
    CASE lets Spark's code generator split the branches into separate
    methods, which keeps large ensembles inside whole-stage codegen.
    """
    missing = F.lit(None).cast("double")
    leaves: list[tuple[list[Column], float]] = []
    stack: list[tuple[dict, list[Column]]] = [(TreeEnsemble.root(tree), [])]
    while stack:
        rec, conds = stack.pop()
        if len(conds) > MAX_TREE_DEPTH:
            raise ValueError(f"tree deeper than {MAX_TREE_DEPTH}: its child links form a cycle")
        if TreeEnsemble.is_leaf(rec):
            leaves.append((conds, rec["tree_weight"] * rec["leaf_value"]))
            continue
        x = feats.get(rec["feature"], missing)
        thr, mgl = rec["threshold"], rec["missing_goes_left"]
        stack.append((TreeEnsemble.child(tree, rec, False), conds + [_split_test(x, thr, mgl, False)]))
        stack.append((TreeEnsemble.child(tree, rec, True), conds + [_split_test(x, thr, mgl, True)]))
    if len(leaves) == 1:
        return F.lit(leaves[0][1])
    expr = None
    for conds, value in leaves[:-1]:
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(leaves[-1][1]))


def raw_score_column(ensemble: TreeEnsemble, feats: dict[str, Column]) -> Column:
    """Spark expression of the ensemble's raw score over feature columns ``feats``.

    ``feats`` maps feature names to double columns in which null means
    missing.  Each tree becomes one CASE WHEN; the trees are summed.
    """
    terms = [tree_column(tree, feats) for _, tree in sorted(ensemble.trees.items())]
    # Balanced summation keeps the expression tree shallow.
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0]


def probability_column(ensemble: TreeEnsemble, raw: Column) -> Column:
    """The ensemble's probability from its raw score (logistic or identity link)."""
    if ensemble.link == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))
    return raw


@dataclass
class DenseTrees:
    """An ensemble as (tree, node) arrays for vectorised traversal."""

    feat: np.ndarray    # (T, M) feature index, -1 at leaves
    thr: np.ndarray     # (T, M)
    mgl: np.ndarray     # (T, M) bool
    left: np.ndarray    # (T, M) int
    right: np.ndarray   # (T, M) int
    value: np.ndarray   # (T, M) tree_weight * leaf_value at leaves
    depth: int
    n_features: int


def dense_trees(ensemble: TreeEnsemble, features: tuple[str, ...]) -> DenseTrees:
    """Pack ``ensemble`` against a feature layout; unknown split features read as missing."""
    index = {f: i for i, f in enumerate(features)}
    packed_trees = []
    for _, tree in sorted(ensemble.trees.items()):
        slots: list[dict] = []
        links: list[tuple[int, int]] = []
        stack = [(TreeEnsemble.root(tree), -1, False, 0)]
        depth = 0
        while stack:
            rec, parent, is_left, d = stack.pop()
            if d > MAX_TREE_DEPTH:
                raise ValueError(f"tree deeper than {MAX_TREE_DEPTH}: its child links form a cycle")
            slot = len(slots)
            slots.append(rec)
            links.append((-1, -1))
            if parent >= 0:
                lft, rgt = links[parent]
                links[parent] = (slot, rgt) if is_left else (lft, slot)
            depth = max(depth, d)
            if not TreeEnsemble.is_leaf(rec):
                stack.append((TreeEnsemble.child(tree, rec, True), slot, True, d + 1))
                stack.append((TreeEnsemble.child(tree, rec, False), slot, False, d + 1))
        packed_trees.append((slots, links, depth))
    n_trees = len(packed_trees)
    width = max(len(t[0]) for t in packed_trees)
    feat = np.full((n_trees, width), -1, dtype=np.int64)
    thr = np.full((n_trees, width), np.nan)
    mgl = np.zeros((n_trees, width), dtype=bool)
    left = np.zeros((n_trees, width), dtype=np.int64)
    right = np.zeros((n_trees, width), dtype=np.int64)
    value = np.zeros((n_trees, width))
    for ti, (slots, links, _) in enumerate(packed_trees):
        for si, rec in enumerate(slots):
            if TreeEnsemble.is_leaf(rec):
                value[ti, si] = rec["tree_weight"] * rec["leaf_value"]
                continue
            feat[ti, si] = index.get(rec["feature"], len(features))
            thr[ti, si] = rec["threshold"]
            mgl[ti, si] = rec["missing_goes_left"]
            left[ti, si], right[ti, si] = links[si]
    depth = max(t[2] for t in packed_trees)
    return DenseTrees(feat, thr, mgl, left, right, value, depth, len(features))


def leaf_values_per_tree(trees: DenseTrees, x: np.ndarray) -> np.ndarray:
    """(n, T): the weighted leaf value each row of ``x`` reaches in each tree (NaN is missing)."""
    n = x.shape[0]
    xx = np.concatenate([x, np.full((n, 1), np.nan)], axis=1)
    t_idx = np.arange(trees.feat.shape[0])[None, :]
    rows = np.arange(n)[:, None]
    node = np.zeros((n, trees.feat.shape[0]), dtype=np.int64)
    for _ in range(trees.depth):
        f = trees.feat[t_idx, node]                                   # (n, T)
        split = f >= 0
        xv = xx[rows, np.where(split, f, trees.n_features)]
        with np.errstate(invalid="ignore"):
            go_left = np.where(np.isnan(xv), trees.mgl[t_idx, node], xv <= trees.thr[t_idx, node])
        nxt = np.where(go_left, trees.left[t_idx, node], trees.right[t_idx, node])
        node = np.where(split, nxt, node)
    return trees.value[t_idx, node]


def dense_raw_scores(trees: DenseTrees, x: np.ndarray) -> np.ndarray:
    """Raw score per row of ``x`` (n, F; NaN is missing), all trees at once."""
    return leaf_values_per_tree(trees, x).sum(axis=1)


def raw_scores_udf(spark: SparkSession, ensembles: dict[str, TreeEnsemble],
                   features: tuple[str, ...]):
    """A scalar pandas UDF of the feature columns returning a struct of raw scores.

    One field per ensemble name; one Python pass scores every ensemble.
    """
    ship_package(spark)
    packed = {name: dense_trees(e, features) for name, e in ensembles.items()}
    schema = ", ".join(f"{name} double" for name in packed)

    @pandas_udf(schema)
    def score(*cols: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        return pd.DataFrame({name: dense_raw_scores(t, x) for name, t in packed.items()})

    return score


# ---------------------------------------------------------------------------
# Numpy view of an ensemble, shared by batch scoring checks and tree SHAP.


@dataclass
class LeafPaths:
    """Every root-to-leaf path of an ensemble as padded arrays.

    For leaf ``l`` and split position ``p`` on its path: the feature index,
    threshold, missing direction and the direction the path takes; splits on
    the same feature share a slot ``d`` whose cover fraction ``z`` is the
    product of the child/parent cover ratios of those splits.
    """

    value: np.ndarray        # (L,) tree_weight * leaf_value
    split_feat: np.ndarray   # (L, P) int, -1 for padding
    split_thr: np.ndarray    # (L, P)
    split_mgl: np.ndarray    # (L, P) bool
    split_left: np.ndarray   # (L, P) bool: path goes left at this split
    split_slot: np.ndarray   # (L, P) int
    slot_feat: np.ndarray    # (L, D) int, -1 for padding
    slot_z: np.ndarray       # (L, D)
    n_features: int

    @property
    def depth(self) -> int:
        return self.slot_feat.shape[1]


def leaf_paths(ensemble: TreeEnsemble, features: tuple[str, ...]) -> LeafPaths:
    """Enumerate the reachable leaves of ``ensemble`` against a feature layout.

    A split on a feature outside the layout (or on no feature) reads a
    missing value for every row, so it routes the missing way and is not a
    player of the SHAP game; the other side is unreachable.
    """
    index = {f: i for i, f in enumerate(features)}
    missing_index = len(features)  # a column that is always missing
    leaves: list[tuple[float, list[tuple[int, float, bool, bool, float]]]] = []
    for _, tree in sorted(ensemble.trees.items()):
        stack = [(TreeEnsemble.root(tree), [])]
        while stack:
            rec, path = stack.pop()
            if len(path) > MAX_TREE_DEPTH:
                raise ValueError(f"tree deeper than {MAX_TREE_DEPTH}: its child links form a cycle")
            if TreeEnsemble.is_leaf(rec):
                leaves.append((rec["tree_weight"] * rec["leaf_value"], path))
                continue
            f = index.get(rec["feature"], missing_index)
            thr, mgl, parent = rec["threshold"], rec["missing_goes_left"], rec["cover"]
            if f == missing_index:
                # A feature outside the layout is missing for every row: the split is
                # not a player and always routes the missing way.
                stack.append((TreeEnsemble.child(tree, rec, mgl), path))
                continue
            for left in (True, False):
                child = TreeEnsemble.child(tree, rec, left)
                ratio = child["cover"] / parent if parent > 0 else 0.5
                stack.append((child, path + [(f, thr, mgl, left, ratio)]))
    n_leaves = len(leaves)
    max_p = max((len(p) for _, p in leaves), default=0) or 1
    slots_per_leaf = [sorted({s[0] for s in p}) for _, p in leaves]
    max_d = max((len(s) for s in slots_per_leaf), default=0) or 1
    value = np.zeros(n_leaves)
    split_feat = np.full((n_leaves, max_p), -1, dtype=np.int64)
    split_thr = np.zeros((n_leaves, max_p))
    split_mgl = np.zeros((n_leaves, max_p), dtype=bool)
    split_left = np.zeros((n_leaves, max_p), dtype=bool)
    split_slot = np.zeros((n_leaves, max_p), dtype=np.int64)
    slot_feat = np.full((n_leaves, max_d), -1, dtype=np.int64)
    slot_z = np.ones((n_leaves, max_d))
    for li, ((v, path), slots) in enumerate(zip(leaves, slots_per_leaf)):
        value[li] = v
        slot_of = {f: d for d, f in enumerate(slots)}
        for d, f in enumerate(slots):
            slot_feat[li, d] = f
        for p, (f, thr, mgl, left, ratio) in enumerate(path):
            split_feat[li, p] = f
            split_thr[li, p] = thr
            split_mgl[li, p] = mgl
            split_left[li, p] = left
            split_slot[li, p] = slot_of[f]
            slot_z[li, slot_of[f]] *= ratio
    return LeafPaths(value, split_feat, split_thr, split_mgl, split_left, split_slot,
                     slot_feat, slot_z, len(features))


def path_indicators(paths: LeafPaths, x: np.ndarray) -> np.ndarray:
    """o[n, l, d]: 1 when row n satisfies every split of slot d on leaf l's path.

    ``x`` is (n, F) with NaN for missing; a split on an unknown feature reads
    a missing value.
    """
    n = x.shape[0]
    n_leaves, max_p = paths.split_feat.shape
    xx = np.concatenate([x, np.full((n, 1), np.nan)], axis=1)
    o = np.ones((n, n_leaves, paths.depth))
    leaf_idx = np.arange(n_leaves)
    for p in range(max_p):
        valid = paths.split_feat[:, p] >= 0
        if not valid.any():
            continue
        f = np.where(valid, paths.split_feat[:, p], paths.n_features)
        xv = xx[:, f]                                   # (n, L)
        with np.errstate(invalid="ignore"):
            went_left = np.where(np.isnan(xv), paths.split_mgl[:, p], xv <= paths.split_thr[:, p])
        sat = (went_left == paths.split_left[:, p]) | ~valid
        o[:, leaf_idx, paths.split_slot[:, p]] *= sat
    return o


def raw_scores(paths: LeafPaths, x: np.ndarray) -> np.ndarray:
    """Raw ensemble score per row, computed from the leaf paths."""
    o = path_indicators(paths, x)
    return (o.prod(axis=2) * paths.value).sum(axis=1)
