"""Tree-ensemble scoring of the model input matrix.

A model is a base score plus one leaf per tree. At a split the row goes to
``missing_id`` when the feature is NULL, else to ``yes_id`` when the value,
rounded to a 32-bit float, is below ``split``, else to ``no_id``.

Trees are data like the rows they score, and never pass through the driver.
They are taken in ranges of ``TREES`` trees a model. For each range, every
partition of rows gets the range's trees first and then its rows, which
``mapInArrow`` takes through the trees batch by batch. The scores so far travel
with the rows, so leaves are added tree by tree in one order, and a score
depends neither on the batch nor on the size of the ranges.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Trees of each model that a task holds at a time, as a few hundred bytes each.
TREES = 5000
#: Tested splits that a batch of rows keeps, one byte a row each.
MASKS = 1000
NODE = ["node_id", "feature", "split", "yes_id", "no_id", "missing_id", "leaf"]


@dataclass(frozen=True)
class Models:
    """Base scores by model, the features that trees may test, and the trees, one row each."""

    base: dict[int, float]
    features: list[str]
    trees: DataFrame
    last_tree: int


def load_models(ensembles: DataFrame, nodes: DataFrame, model_ids: Sequence[int] | None = None) -> Models:
    """Models ready for scoring; node rows repeated in the table count once.

    Missing models and malformed trees raise ``ValueError``.
    """
    if model_ids is not None:
        ensembles = ensembles.where(F.col("model_id").isin([int(m) for m in model_ids]))
    rows = ensembles.collect()  # one row a model
    base = {int(r.model_id): float(r.base_score) for r in rows}
    absent = [m for m in model_ids or [] if int(m) not in base]
    if absent:
        raise ValueError(f"models {absent} are not in the ensemble tables")
    features = list(dict.fromkeys(f for r in rows for f in r.features or []))
    trees = (nodes.where(F.col("model_id").isin(list(base))).dropDuplicates(["model_id", "tree_id", "node_id"])
             .groupBy("model_id", "tree_id").agg(F.collect_list(F.struct(*NODE)).alias("nodes")))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def check(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found = [f"model {r['model_id']} tree {r['tree_id']}{problem}" for r in batch.to_pylist()
                     for problem in tree_problems(r["nodes"], features)]
            yield pa.record_batch([pa.array(found, pa.string())], ["problem"])

    last, problems, first = trees.agg(F.max("tree_id")).join(
        trees.mapInArrow(check, "problem string").agg(F.count("problem"), F.min("problem"))).first()
    if problems:
        raise ValueError(f"malformed trees ({problems} problems), for example {first}")
    return Models(base, features, trees, -1 if last is None else int(last))


def tree_problems(nodes: Sequence[dict], features: Sequence[str]) -> list[str]:
    """Why a tree cannot be scored: broken splits, leaves without values, cycles."""
    tree, out = {n["node_id"]: n for n in nodes}, []
    if 0 not in tree:
        return [": no root node"]
    for number, node in tree.items():
        if node["feature"] is None:
            if node["leaf"] is None:
                out.append(f" node {number}: neither a split nor a leaf value")
            continue
        if node["feature"] not in features:
            out.append(f" node {number}: {node['feature']} is no input of the model")
        if node["split"] is None:
            out.append(f" node {number}: split without a threshold")
        out += [f" node {number}: {kind} {node[kind]} does not exist" for kind in ("yes_id", "no_id", "missing_id")
                if node[kind] not in tree]
    if not out and _depth(tree) is None:
        out.append(": the nodes form a cycle")
    return out


def _depth(tree: dict[int, dict]) -> int | None:
    """Splits on the longest way from the root to a leaf; None when the nodes form a cycle."""
    level, depth = {0}, 0
    while level := {tree[n][k] for n in level if tree[n]["feature"] is not None for k in ("yes_id", "no_id", "missing_id")}:
        depth += 1
        if depth > len(tree):
            return None
    return depth


def feature_list(ensembles: DataFrame) -> list[str]:
    """The ordered model input names; every model must use the same list."""
    lists = {tuple(r.features) for r in ensembles.select("features").distinct().collect()}
    if len(lists) != 1:
        raise ValueError("models disagree on their feature list")
    return list(lists.pop())


#: A prepared split: node, column, threshold, and the nodes for values below it, not below it and missing.
Split = tuple[int, int, float, int, int, int]


def prepared(nodes: Sequence[dict], features: Sequence[str]) -> tuple[list[Split], list[float], list[int]]:
    """A tree as its splits, children first, its leaf values, and the leaf number of each node (-1 at a split)."""
    tree, place = {n["node_id"]: n for n in nodes}, {f: i for i, f in enumerate(features)}
    slots = {number: i for i, number in enumerate([0, *(n for n in tree if n)])}
    leaves = [n for n in slots if tree[n]["feature"] is None]
    numbers = [leaves.index(n) if tree[n]["feature"] is None else -1 for n in slots]
    splits, done, waiting = [], set(leaves), [0]
    while waiting:
        number = waiting[-1]
        node = tree[number]
        ahead = [] if number in done else [w for k in ("yes_id", "no_id", "missing_id") if (w := node[k]) not in done]
        waiting += ahead
        if not ahead:
            waiting.pop()
            if number not in done:
                done.add(number)
                splits.append((slots[number], place[node["feature"]], _next_float32(node["split"]),
                               *[slots[node[k]] for k in ("yes_id", "no_id", "missing_id")]))
    return splits, [tree[n]["leaf"] for n in leaves], numbers


def _next_float32(split: float) -> float:
    """The smallest 32-bit float that is not below ``split``: the same 32-bit values are below both."""
    with np.errstate(over="ignore"):
        near = np.float32(split)
    return float(np.nextafter(near, np.float32(np.inf)) if float(near) < split else near)


def add_leaves(trees: Iterable[tuple[int, bytes]], values: np.ndarray, absent: np.ndarray, scores: np.ndarray) -> None:
    """Add the leaves of pickled ``(place of the model, tree)`` to the scores (models x rows), tree by tree.

    ``values`` (features x rows) are 32-bit floats, NaN where ``absent``. NaN is below no split. Each split is
    tested for all rows at once, as a mask of 0 and -1 that picks between the leaf numbers of its two sides;
    trees with the same split share the mask.
    """
    masks: dict[tuple[int, float, bool], np.ndarray] = {}
    for owner, tree in trees:
        splits, leaves, numbers = pickle.loads(tree)
        wide = np.int8 if len(leaves) <= 128 else np.int32
        for node, column, split, yes, no, missing in splits:
            key = column, split, missing == yes
            mask = masks.get(key)
            if mask is None:
                if len(masks) >= MASKS:
                    masks.clear()
                below = values[column] < np.float32(split)
                mask = masks[key] = -(below | absent[column] if missing == yes else below).view(np.int8)
            below, other = numbers[yes], numbers[no]
            picked = (mask.astype(wide, copy=False) & (below ^ other)) ^ other
            if missing not in (yes, no):
                picked ^= -absent[column].view(np.int8).astype(wide, copy=False) & (picked ^ numbers[missing])
            numbers[node] = picked
        scores[owner] += np.array(leaves, float).take(numbers[0])


def _batch_inputs(batch: pa.RecordBatch, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(values as 32-bit floats, which of them are missing), one row per feature."""
    values, absent = np.empty((len(columns), batch.num_rows), np.float32), np.empty((len(columns), batch.num_rows), bool)
    for i, name in enumerate(columns):
        column = batch.column(name)
        absent[i] = column.is_null().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            values[i] = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values, absent


def _with_scores(rows: DataFrame, keys: Sequence[str], models: Models, model_ids: Sequence[int], name: str) -> DataFrame:
    """``rows`` with the array ``name`` of the models' scores, in the order of ``model_ids``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    places = {int(m): i for i, m in enumerate(model_ids)}
    slots = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features, columns = models.features, rows.columns
    out = StructType([*rows.schema.fields, StructField(name, ArrayType(DoubleType()))])

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("model_id"), batch.column("tree_id"), pa.array(
                [pickle.dumps(prepared(nodes, features)) for nodes in batch.column("nodes").to_pylist()], pa.binary())],
                ["model_id", "tree_id", "tree"])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        trees, ordered = {}, None
        for batch in batches:
            ahead = batch.num_rows - batch.column("_row").true_count  # trees come before rows
            if ahead:
                model, number, tree = batch.column("_tree").slice(0, ahead).flatten()
                trees.update(zip(zip(map(places.get, model.to_pylist()), number.to_pylist()), tree.to_pylist()))
            part = batch.slice(ahead)
            if not part.num_rows:
                continue
            ordered = ordered or [(owner, trees[owner, number]) for owner, number in sorted(trees)]
            scores = part.column(name).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1).T.copy()
            add_leaves(ordered, *_batch_inputs(part, features), scores)
            ends = pa.array(np.arange(part.num_rows + 1) * len(places), pa.int32())
            yield pa.record_batch([*[part.column(c) for c in columns],
                                   pa.ListArray.from_arrays(ends, pa.array(scores.T.reshape(-1)))], [*columns, name])

    scored = rows.withColumn(name, F.array(*[F.lit(models.base[m]) for m in places]))
    for first in range(0, models.last_tree + 1, TREES):
        trees = models.trees.where(F.col("model_id").isin(list(places)) & F.col("tree_id").between(first, first + TREES - 1))
        trees = trees.mapInArrow(prepare, "model_id long, tree_id int, tree binary")
        trees = trees.select(F.explode(F.expr(f"sequence(0L, {slots - 1}L)")).alias("_slot"),
                             F.lit(False).alias("_row"), F.struct("model_id", "tree_id", "tree").alias("_tree"))
        dealt = scored.select("*", F.pmod(F.xxhash64(*keys), F.lit(slots)).alias("_slot"), F.lit(True).alias("_row"))
        scored = (trees.unionByName(dealt, allowMissingColumns=True).repartition("_slot").sortWithinPartitions("_row")
                  .mapInArrow(score, out))
    return scored


def score_columns(matrix: DataFrame, keys: Sequence[str], models: Models, model_ids: Sequence[int],
                  names: Sequence[str] | None = None) -> DataFrame:
    """``keys`` and one score column per model (``score_<id>`` by default)."""
    names = list(names) if names is not None else [f"score_{int(m)}" for m in model_ids]
    scored = _with_scores(matrix.select(*keys, *models.features), keys, models, model_ids, "_scores")
    return scored.select(*keys, *[F.col("_scores")[i].alias(n) for i, n in enumerate(names)])


def screened_means(matrix: DataFrame, keys: Sequence[str], models: Models, screen: Sequence[int],
                   floor: float, cascade: Sequence[int]) -> DataFrame:
    """``keys, screen_score, score`` of the rows whose mean over the ``screen`` models exceeds ``floor``.

    The other cascade models run on the rows that pass the screen only.
    """
    rest = [m for m in cascade if m not in screen]
    place = {m: F.col("_screen")[i] for i, m in enumerate(screen)} | {m: F.col("_rest")[i] for i, m in enumerate(rest)}

    def mean(ids: Sequence[int]) -> Column:
        return F.aggregate(F.array(*[place[m] for m in ids]), F.lit(0.0), lambda total, s: total + s) / float(len(ids))

    screened = (_with_scores(matrix.select(*keys, *models.features), keys, models, screen, "_screen")
                .withColumn("screen_score", mean(screen)).where(F.col("screen_score") > floor))
    scored = _with_scores(screened, keys, models, rest, "_rest") if rest else screened
    return scored.select(*keys, "screen_score", mean(cascade).alias("score"))


def mean_of(columns: Sequence[str]) -> Column:
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return total / F.lit(float(len(columns)))


def long_scores(scored: DataFrame, keys: Sequence[str], model_ids: Sequence[int],
                names: Sequence[str] | None = None) -> DataFrame:
    """One row per key and model: ``model_id, score``."""
    names = list(names) if names is not None else [f"score_{m}" for m in model_ids]
    pairs = F.array(*[F.struct(F.lit(int(m)).cast("long").alias("model_id"), F.col(n).alias("score"))
                      for m, n in zip(model_ids, names)])
    return scored.select(*keys, F.inline(pairs))
