"""Mining hard negatives: rows of another label that score just below a positive of the anchor.

Every row stores its norm and its angles to a few reference directions. By the triangle inequality on the
sphere, these confine the angle between any two rows, and so their inner product, to an interval. A pair is
scored only if that interval meets a window that is wanted. The same bound, on the ranges of a whole cell of
rows, keeps an anchor from being sent there at all. The bounds are safe, so the result is exact.

Positives are sought among the rows of the anchor's label, and negatives in the cells within its reach. Either
way, a row is copied only for the anchors that come to its group, and stays where it is if none does.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.characters import build_list_array, build_struct_array
from cyclewatch.llm.frames import store
from cyclewatch.llm.vectors import to_padded_matrix

# More than single precision can lose in an angle or a cosine.
_BOUND_TOLERANCE = 1e-5

# The largest 64-bit integer that is also a double.
_MAX_SAFE_INT64 = 2**63 - 1_024

# Labels are hashed into this many groups, which bounds the table of group sizes that is broadcast.
_LABEL_GROUPS = 2**16

_KMEANS_ITERATIONS = 5
_INDEX_ENTRY_SCHEMA = (
    "struct<vector: array<long>, norm: double, angles: array<float>, cell: long>"
)
_TILE_KEYS = ("group", "anchor_part", "row_part")
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


class BoundingRegions(NamedTuple):
    """Ranges of angles, a row for each reference, and of norms. A vector is a region whose ranges are points."""

    least_angles: np.ndarray
    most_angles: np.ndarray
    least_norm: np.ndarray
    most_norm: np.ndarray

    def score_bounds(
        self, angles: np.ndarray, norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Integers that enclose the inner product of one vector with anything in each region."""
        own = angles[:, None]
        narrowest = np.maximum(self.least_angles - own, own - self.most_angles).max(
            axis=0
        )
        widest = np.minimum(
            own + self.most_angles, 2 * math.pi - own - self.least_angles
        ).min(axis=0)
        least = (
            np.cos(np.minimum(widest + _BOUND_TOLERANCE, math.pi)) - _BOUND_TOLERANCE
        )
        most = np.cos(np.maximum(narrowest - _BOUND_TOLERANCE, 0)) + _BOUND_TOLERANCE
        low = np.floor(
            norm * np.where(least < 0, self.most_norm, self.least_norm) * least
        )
        high = np.ceil(
            norm * np.where(most > 0, self.most_norm, self.least_norm) * most
        )
        return tuple(
            np.clip(bound, -_MAX_SAFE_INT64, _MAX_SAFE_INT64).astype(np.int64)
            for bound in (low, high)
        )

    def meet(
        self, angles: np.ndarray, norm: float, floors: np.ndarray, ceilings: np.ndarray
    ) -> np.ndarray:
        """Which regions may hold a score in one of the windows from `floors` to `ceilings`."""
        low, high = self.score_bounds(angles, norm)
        return (
            np.maximum(low, floors[:, None]) <= np.minimum(high, ceilings[:, None])
        ).any(axis=0)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _quantize(
    embeddings: pa.Array, scale: int, least_width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The whole-numbered vectors and which of them are usable. The others become zero."""
    values = embeddings.values.cast(pa.float64()).fill_null(math.nan)
    with np.errstate(over="ignore", invalid="ignore"):
        vectors = np.floor(
            scale
            * to_padded_matrix(
                pa.ListArray.from_arrays(embeddings.offsets, values), least_width
            )
        )
        usable = (np.abs(vectors) <= _MAX_SAFE_INT64).all(axis=1)
    return np.where(usable[:, None], vectors, 0), usable


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors. A zero vector, whose direction has no effect on any score, gets the first axis."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > 0, vectors, np.arange(vectors.shape[1]) == 0) / np.where(
        norms > 0, norms, 1
    )


def _fit_centroids(
    rows: DataFrame, scale: int, count: int, sample_rows: int
) -> np.ndarray:
    """The centres of spherical k-means on a sample. They decide how much is pruned, but not the result."""
    sample = (
        rows.orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    points = _to_unit_vectors(_quantize(sample["embedding"].combine_chunks(), scale)[0])
    if not len(points):
        return np.ones((1, 1))
    centres = points[:count]
    for _ in range(_KMEANS_ITERATIONS):
        members = (points @ centres.T).argmax(axis=1) == np.arange(len(centres))[
            :, None
        ]
        centres = _to_unit_vectors(members @ points)
    return centres


def _build_index(rows: DataFrame, references: np.ndarray, scale: int) -> DataFrame:
    """The usable rows with their integer `vector`, `norm`, `angles` and `cell`: the nearest reference."""

    def place(embeddings: pa.Array) -> pa.Array:
        vectors, usable = _quantize(embeddings, scale, references.shape[1])
        angles = np.arccos(
            np.clip(
                _to_unit_vectors(vectors)[:, : references.shape[1]] @ references.T,
                -1,
                1,
            )
        )
        return build_struct_array(
            vector=_to_list_array(vectors.astype(np.int64)),
            norm=pa.array(np.linalg.norm(vectors, axis=1), mask=~usable),
            angles=_to_list_array(angles.astype(np.float32)),
            cell=angles.argmin(axis=1),
        )

    # Unless it counts as nondeterministic, the function is run once more for the filter.
    placed = rows.withColumn(
        "place",
        F.arrow_udf(place, _INDEX_ENTRY_SCHEMA).asNondeterministic()("embedding"),
    )
    usable = placed.where(F.col("place.norm").isNotNull())
    once = usable.groupBy("vec_id").agg(
        F.min(F.struct("label", "place", "is_anchor")).alias("row")
    )
    return once.select("vec_id", "row.label", "row.is_anchor", "row.place.*")


class _Tile:
    """Some anchors and some rows of the index, as arrays."""

    def __init__(self, anchors: pa.Table, rows: pa.Table) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.anchor_ids = anchors["vec_id"].to_numpy()
        self.vectors = to_padded_matrix(rows["vector"])
        self.anchor_vectors = to_padded_matrix(
            anchors["vector"], self.vectors.shape[1]
        )[:, : self.vectors.shape[1]]
        known = rows["label"].unique()
        self.labels, self.anchor_labels = (
            pc.index_in(side["label"], known).fill_null(-1).to_numpy()
            for side in (rows, anchors)
        )
        angles = to_padded_matrix(rows["angles"]).T.copy()
        norms = rows["norm"].to_numpy()
        self.regions = BoundingRegions(angles, angles, norms, norms)
        self.places = (
            list(zip(to_padded_matrix(anchors["angles"]), anchors["norm"].to_numpy()))
            if len(rows)
            else []
        )

    def best_first(
        self, anchor: int, rows: np.ndarray, least: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and exact scores of those `rows` that reach `least`."""
        own, (_, norm) = self.anchor_vectors[anchor], self.places[anchor]
        if len(
            risky := rows[
                self.regions.most_norm.take(rows) * norm > _MAX_SAFE_INT64 / 2
            ]
        ):
            rows = np.setdiff1d(
                rows,
                risky[
                    abs(self.vectors[risky].astype(object) @ own.astype(object))
                    > _MAX_SAFE_INT64
                ],
            )
        scores = self.vectors.take(rows, axis=0) @ own
        ids = self.ids[rows[scores >= least]]
        scores = scores[scores >= least]
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]


def _compute_score_floors(scores: np.ndarray, percent: int) -> np.ndarray:
    """The least integers that reach `percent` of the scores, computed without overflow."""
    hundreds, rest = np.divmod(scores, 100)
    return hundreds * percent - (-rest * percent // 100)


def _find_positives(anchors: pa.Table, rows: pa.Table, count: int) -> Iterator[tuple]:
    """Each anchor's best rows of its label. One whose bound is below those of `count` others is not scored."""
    tile = _Tile(anchors, rows)
    for anchor, place in enumerate(tile.places):
        peers = np.flatnonzero(
            (tile.labels == tile.anchor_labels[anchor])
            & (tile.ids != tile.anchor_ids[anchor])
        )
        if len(peers):
            low, high = BoundingRegions(
                *(ends[..., peers] for ends in tile.regions)
            ).score_bounds(*place)
            certain = np.sort(low)[-count:][0]
            ids, scores = tile.best_first(anchor, peers[high >= certain], certain)
            yield tile.anchor_ids[anchor], ids[:count], scores[:count]


def _find_negatives(
    anchors: pa.Table, rows: pa.Table, count: int, percent: int
) -> Iterator[tuple]:
    """For each anchor and positive, the best rows of other labels in the positive's window."""
    tile = _Tile(anchors, rows)
    for anchor, (place, positives) in enumerate(zip(tile.places, anchors["positives"])):
        positive_ids, ceilings = (
            field.to_numpy() for field in positives.values.flatten()
        )
        floors = _compute_score_floors(ceilings, percent)
        possible = tile.regions.meet(*place, floors, ceilings) & (
            tile.labels != tile.anchor_labels[anchor]
        )
        ids, scores = tile.best_first(anchor, np.flatnonzero(possible), floors.min())
        for positive, floor, ceiling in zip(positive_ids, floors, ceilings):
            if len(
                chosen := np.flatnonzero((scores >= floor) & (scores <= ceiling))[
                    :count
                ]
            ):
                yield tile.anchor_ids[anchor], positive, ceiling, ids[chosen], scores[
                    chosen
                ]


def _find_candidate_cells(index: DataFrame, references: int, percent: int) -> Column:
    """The cells that may hold a negative for one of an anchor's `positives`. There is at most one per reference."""

    def angles(end: Callable[[Column], Column]) -> Column:
        return F.array(
            *(end(F.col("angles")[reference]) for reference in range(references))
        )

    cells = (
        index.groupBy("cell")
        .agg(angles(F.min), angles(F.max), F.min("norm"), F.max("norm"))
        .toArrow()
    )
    numbers = cells[0].to_numpy()
    least_angles = to_padded_matrix(cells[1]).T
    most_angles = to_padded_matrix(cells[2]).T
    regions = BoundingRegions(
        least_angles, most_angles, cells[3].to_numpy(), cells[4].to_numpy()
    )

    def reach(angles: pa.Array, norms: pa.Array, scores: pa.Array) -> pa.Array:
        windows = (
            (_compute_score_floors(ceilings, percent), ceilings)
            for ceilings in scores.to_numpy(zero_copy_only=False)
        )
        places = zip(to_padded_matrix(angles), norms.to_numpy())
        anchors, cells = np.nonzero(
            [regions.meet(*place, *window) for place, window in zip(places, windows)]
        )
        return build_list_array(anchors, len(norms), numbers[cells])

    return F.arrow_udf(reach, "array<long>")(
        "angles", "norm", "positives.positive_score"
    )


def _assign_tiles(
    anchors: DataFrame, rows: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides in the `_TILE`s where each part of a `group`'s anchors meets each part of its rows once."""
    sides = anchors.select("group", F.lit(True).alias("asks")).union(
        rows.select("group", F.lit(False))
    )
    anchor_parts, row_parts = (
        F.ceil(F.count_if(side) / tile_rows) for side in (F.col("asks"), ~F.col("asks"))
    )
    grids = sides.groupBy("group").agg(
        anchor_parts.alias("anchor_parts"), row_parts.alias("row_parts")
    )
    grids = F.broadcast(grids.where("anchor_parts > 0 AND row_parts > 0"))

    def in_tiles(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.join(grids, "group").withColumn(
            own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s"))
        )
        placed = placed.withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        )
        # Fresh names keep the two sides apart although both come from the index.
        return placed.select(
            *(F.col(name).alias(name) for name in [*side.columns, own, other])
        )

    return in_tiles(anchors, "anchor_part", "row_part"), in_tiles(
        rows, "row_part", "anchor_part"
    )


def _search(
    anchors: DataFrame, rows: DataFrame, find: Callable[..., Iterator], names: tuple
) -> DataFrame:
    """What `find` yields in the tiles of two sides that are `_dealt`."""

    def in_tile(some_anchors: pa.Table, some_rows: pa.Table) -> pa.Table:
        found = [
            np.broadcast_arrays(*columns) for columns in find(some_anchors, some_rows)
        ]
        return pa.table(
            list(np.hstack([np.empty((len(names), 0), np.int64), *found])), names
        )

    tiles = anchors.groupBy(*_TILE_KEYS).cogroup(rows.groupBy(*_TILE_KEYS))
    return tiles.applyInArrow(in_tile, ", ".join(f"{name} long" for name in names))


def _select_top_k(
    found: DataFrame, keys: list[str], kind: str, count: int
) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(
        F.desc(f"{kind}_score"), f"{kind}_id"
    )
    return found.withColumn("rank", F.row_number().over(best_first)).where(
        F.col("rank") <= count
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    floor_percent: int = 80,
    scale: int = 256,
    references: int = 16,
    sample_rows: int = 2_048,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Training triples from a table of `vec_id`, `embedding` and `label`, for the rows where `is_anchor` holds.

    A component x counts as floor(`scale` * x), and a row's score is its inner product with the anchor. Higher
    scores come first, ties by smaller id. An anchor's `positives` are its first other rows of the same label.
    For each, the first `negatives` rows of other labels are returned that score from `floor_percent` to 100
    percent of it: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    The `references` are fitted to `sample_rows` rows, and a task compares about `tile_rows` anchors with as
    many rows. None of the three has a bearing on the result.

    - A row takes no part if its id, label or vector is null, or a component is null, not finite or beyond
      64-bit integers. Nor does a pair whose score is beyond them, since no result could hold it.
    - Zero and empty vectors score 0, and a shorter vector counts as filled up with zeros.
    - A positive with a negative score has an empty window. Without positives or negatives there is no row.
    - Rows that share an id count once: the one with the smallest label, then vector.
    - An empty table gives an empty one. Other columns serve only `is_anchor`.
    """
    if (
        min(positives, negatives, references, sample_rows, tile_rows) < 1
        or not 0 <= floor_percent <= 100
    ):
        raise ValueError(
            "Counts must be at least 1, and floor_percent between 0 and 100."
        )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    rows = rows.dropna(subset=["vec_id", "label", "embedding"])
    directions = _fit_centroids(rows, scale, references, sample_rows)
    index = store(_build_index(rows, directions, scale), "angle-index")

    by_label = index.drop("cell").withColumn(
        "group", F.pmod(F.xxhash64("label"), F.lit(_LABEL_GROUPS))
    )
    find = functools.partial(_find_positives, count=positives)
    best = _search(
        *_assign_tiles(by_label.where("is_anchor"), by_label, tile_rows),
        find,
        _POSITIVE_COLUMNS,
    )
    best = _select_top_k(best, ["anchor_id"], "positive", positives).groupBy(
        F.col("anchor_id").alias("vec_id")
    )
    best = best.agg(F.collect_list(F.struct(*_POSITIVE_COLUMNS[1:])).alias("positives"))

    reached = _find_candidate_cells(index, len(directions), floor_percent)
    anchors = store(
        index.where("is_anchor")
        .drop("cell")
        .join(best, "vec_id")
        .withColumn("group", reached),
        "anchors",
    )
    visitors = anchors.withColumn("group", F.explode("group"))
    by_cell = index.withColumnRenamed("cell", "group")
    find = functools.partial(_find_negatives, count=negatives, percent=floor_percent)
    hard = _search(
        *_assign_tiles(visitors, by_cell, tile_rows), find, _NEGATIVE_COLUMNS
    )
    hard = _select_top_k(hard, ["anchor_id", "positive_id"], "negative", negatives)
    return hard.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
