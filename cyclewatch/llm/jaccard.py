"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Sets of similar size are compared in tiles. Each set is hashed into a bitmap. Every differing bit implies
at least one differing shingle, so a popcount gives an upper bound on the overlap of two sets (Sandes,
Teodoro and Melo, 2020). Only pairs that pass this filter have their sorted arrays intersected.

Tiling all sets of a given size would be quadratic in the corpus size. Identical sets are therefore
deduplicated first, and tiles only cover blocks of sets whose rarest shingles overlap, as they must for any
linked pair (prefix filtering). Neither step loses a link. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.characters import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from cyclewatch.llm.components import connected_components
from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.shingles import build_candidate_sets
from cyclewatch.llm.skew import skew_join
from cyclewatch.llm.tiles import LEFT, RIGHT, map_tiles, get_side_indices

_SETS_PER_PART = 512
_SHINGLES_PER_PART = 1 << 20
_BITS_PER_SHINGLE = 4
_CELL_KEYS = ["block", "band"]

# Up to this many sets per cell, an all-pairs comparison is cheaper than a second pass.
_CROWD = 10_000
_SETS_PER_BATCH = 100


def build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, with a bit set for each shingle."""
    num_bits = max(
        64, 1 << int(_BITS_PER_SHINGLE * np.diff(offsets).max() - 1).bit_length()
    )
    bits = np.zeros((len(offsets) - 1, num_bits), bool)
    bits[offsets_to_parent_indices(offsets), shingles & (num_bits - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def compute_overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of shingles the probe set shares with each candidate."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    return (sizes[probe] + sizes[candidates] - hamming_distances) // 2


def _find_similar_pairs(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Return the tile's similar pairs as three rows: smaller set index, larger set index and overlap."""
    ids = tile["id"].to_numpy()
    sizes = tile["size"].to_numpy()
    shingles = tile["shingles"].flatten().to_numpy()
    offsets = lengths_to_offsets(sizes)
    bitmaps = build_bitmaps(shingles, offsets)
    rank = np.argsort(np.lexsort([ids, sizes]))
    right = get_side_indices(tile, RIGHT)
    blocks = tile["blocks"].flatten().to_numpy()
    members = tile["blocks"].value_parent_indices().to_numpy()
    is_earlier_block = blocks < tile["block"][0].as_py()
    blocks = blocks[is_earlier_block]
    members = members[is_earlier_block]

    def meets_threshold(
        overlaps: np.ndarray | int, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (sizes[probe] + sizes[candidates] - overlaps) * threshold.numerator
        )

    pairs = [np.empty((3, 0), np.int64)]
    for probe in get_side_indices(tile, LEFT):
        candidates = right[
            (rank[right] > rank[probe]) & meets_threshold(sizes[probe], probe, right)
        ]
        if len(candidates) and len(probe_blocks := blocks[members == probe]):
            # Compare each pair only in the first block that contains both sets.
            shared_block_counts = np.bincount(
                members[np.isin(blocks, probe_blocks)], minlength=len(ids)
            )
            candidates = candidates[shared_block_counts[candidates] == 0]
        candidates = candidates[
            meets_threshold(
                compute_overlap_bounds(bitmaps, sizes, probe, candidates),
                probe,
                candidates,
            )
        ]
        if len(candidates):
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            candidate_shingles = shingles[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            is_shared = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            pairs.append(
                np.stack([np.full_like(candidates, probe), candidates, overlaps])[
                    :, meets_threshold(overlaps, probe, candidates)
                ]
            )
    return np.concatenate(pairs, axis=1)


def _find_component_roots(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of `count` nodes over the edges (`first`, `second`)."""
    roots = np.arange(count)
    while (roots[first] != roots[second]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _assign_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "id")


class JaccardJoin:
    """Self-join that links `documents` (`doc_id`, `text`) with a Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A to Z lower-cased. Its shingle set holds all distinct
    sequences of `width` words, without truncation; a text with fewer words forms a single shingle. A null text
    or one without words has an empty set and no links. Rows with a null id are dropped, rows with the same
    id are deduplicated by keeping the maximum text, and other columns are not read. Empty input gives
    empty results.
    """

    def __init__(
        self, documents: DataFrame, threshold: float = 0.75, width: int = 5
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width positive"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
        )
        self._sets = store(
            build_candidate_sets(
                texts.where("doc_id IS NOT NULL"), width, self._threshold
            ),
            "sets",
        )
        identical_sets = self._sets.where("digest IS NOT NULL").groupBy(
            "digest", "size"
        )
        classes = identical_sets.agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("set"),
        )
        self._classes = store(classes.withColumnRenamed("set", "shingles"), "classes")
        self._blocks = store(self._find_blocks(), "blocks")

    def _find_blocks(self) -> DataFrame:
        """Compute the blocking keys (`blocks`) of each class of identical sets that may have a link.

        Linked sets share at least `min_overlap` shingles, so they still share one after each drops its
        `min_overlap - 1` most frequent. A block is keyed by the smallest id that retains a shingle, so
        the many shingles of a near-duplicate cluster map to only a few blocks.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        postings = self._classes.select(
            "id", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = store(
            postings.groupBy("shingle").count().where("count > 1"), "frequencies"
        )
        frequency_rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
        )
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        ranked = skew_join(
            postings, frequencies, ["shingle"], ["id"], counted="count"
        ).withColumn("rank", frequency_rank)
        prefix_shingles = store(
            ranked.where(F.col("rank") >= min_overlap).select("id", "size", "shingle"),
            "rarest",
        )
        block_keys = prefix_shingles.groupBy("shingle").agg(
            F.min("id").alias("block"), F.count("*").alias("count")
        )
        assignments = skew_join(
            prefix_shingles,
            block_keys.where("count > 1"),
            ["shingle"],
            ["id"],
            counted="count",
        )
        return assignments.groupBy("id", "size").agg(
            F.collect_set("block").alias("blocks")
        )

    def _cells(self) -> DataFrame:
        """Assign each class to its (block, size band) cells.

        Bands grow by a factor of 1 / threshold, so a set's larger matches are in the same band or the next.
        """
        band = F.floor(F.log("size") / (1e-6 - math.log(self._threshold)))
        bands = F.array(
            F.struct(band.alias("band"), F.lit(LEFT | RIGHT).alias("sides")),
            F.struct((band - 1).alias("band"), F.lit(RIGHT).alias("sides")),
        )
        load = F.greatest(
            F.col("size") / _SHINGLES_PER_PART, F.lit(1 / _SETS_PER_PART)
        ).alias("load")
        members = self._blocks.select("id", "size", F.explode("blocks").alias("block"))
        return members.select(
            "id", "block", load, F.lit(0).alias("lot"), F.inline(bands)
        )

    def _map_tiles(
        self,
        cells: DataFrame,
        compare: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        payloads = self._blocks.join(
            self._classes.select("id", "copies", "shingles"), "id"
        )
        return map_tiles(cells, payloads, [*_CELL_KEYS, "lot"], ["id"], compare, schema)

    def _linked(self, cells: DataFrame) -> DataFrame:
        """Return the link count (`links`) and local component `root` of each linked class in each tile."""
        threshold = self._threshold

        def summarize_links(tile: pa.RecordBatch) -> pa.RecordBatch:
            tile = tile.sort_by("id")
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            src, dst, _ = _find_similar_pairs(tile, threshold)
            link_counts = np.bincount(
                np.r_[src, dst], copies[np.r_[dst, src]], len(ids)
            ).astype(np.int64)
            columns = [ids, ids[_find_component_roots(len(ids), src, dst)], link_counts]
            return pa.record_batch(
                [column[link_counts > 0] for column in columns], ["id", "root", "links"]
            )

        return store(
            self._map_tiles(
                cells, summarize_links, "id bigint, root bigint, links bigint"
            ),
            "linked",
        )

    def _per_document(self, classes: DataFrame) -> DataFrame:
        """Join each document to its class's columns, which are null for documents that needed no class."""
        sets = self._sets.select("doc_id", F.col("size").alias("n_shingles"), "digest")
        with_class = skew_join(
            sets.where("digest IS NOT NULL"), classes, ["digest"], ["doc_id"]
        )
        return with_class.unionByName(
            sets.where("digest IS NULL"), allowMissingColumns=True
        )

    def membership(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` (the smallest id with the same set, or `doc_id` if empty)."""
        members = self._per_document(self._classes.select("digest", "id"))
        return members.select(
            "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return one row per linked pair of classes: `class_id`, the greater `other_class_id`, and `similarity`."""
        threshold = self._threshold

        def score_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
            links = _find_similar_pairs(tile, threshold)
            pair_ids = tile["id"].to_numpy()[links[:2]]
            sizes = tile["size"].to_numpy()[links[:2]]
            columns = [
                pair_ids.min(axis=0),
                pair_ids.max(axis=0),
                links[2] / (sizes.sum(axis=0) - links[2]),
            ]
            return pa.record_batch(
                columns, ["class_id", "other_class_id", "similarity"]
            )

        return self._map_tiles(
            self._cells(),
            score_pairs,
            "class_id bigint, other_class_id bigint, similarity double",
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `n_links`.

        Pairs are aggregated within each tile and never shuffled. Counting links still requires an all-pairs
        comparison of each near-duplicate cluster, spread over many tasks; `components` avoids that cost.
        """
        linked = self._linked(self._cells())
        classes = (
            self._classes.select("digest", "id", "copies")
            .join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(_assign_components(linked.select("id", "root")), "id", "left")
        )
        return self._per_document(classes).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "id", "doc_id").alias("component_id"),
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
        )

    def components(self) -> DataFrame:
        """Return `groups` without `n_links`, at a cost linear in the size of a densely connected cluster."""
        cells = self._cells()
        cell_sizes = cells.groupBy(*_CELL_KEYS).agg(F.count("*").alias("rows"))
        oversized_cells = cell_sizes.where(F.col("rows") > _CROWD)
        if oversized_cells.count():
            components = self._connect_crowds(cells, store(oversized_cells, "crowds"))
        else:
            components = _assign_components(self._linked(cells).select("id", "root"))
        members = self._per_document(
            self._classes.select("digest", "id").join(components, "id", "left")
        )
        return members.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "id", "doc_id").alias("component_id"),
        )

    def _connect_crowds(
        self, cells: DataFrame, oversized_cells: DataFrame
    ) -> DataFrame:
        """Find connected components without an all-pairs comparison of the oversized cells.

        Each member of an oversized cell is first compared within two small hash buckets, which connects most
        members. Pairs within the cell's largest component are then already connected, so the second pass
        only compares pairs with at least one member outside it.
        """
        cells = store(
            skew_join(cells, oversized_cells, _CELL_KEYS, ["id"], "left", "rows"),
            "cells",
        )
        num_buckets = F.ceil(2 * F.col("rows") / min(_SETS_PER_BATCH, _SETS_PER_PART))
        buckets = F.array(
            *(
                F.zeroifnull(F.pmod(F.xxhash64(F.lit(seed), "id"), num_buckets))
                for seed in range(2)
            )
        )
        initial_links = self._linked(
            cells.withColumn("lot", F.explode(F.array_distinct(buckets)))
        )
        components = _assign_components(initial_links.select("id", "root"))

        members = (
            cells.where("rows IS NOT NULL")
            .drop("rows", "lot")
            .join(components, "id", "left")
        )
        members = store(
            members.withColumn("component", F.coalesce("component", "id")), "crowded"
        )
        component_sizes = (
            members.groupBy(*_CELL_KEYS, "component").count().groupBy(*_CELL_KEYS)
        )
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        largest_per_cell = component_sizes.agg(largest, F.sum("count").alias("rows"))
        members = skew_join(
            members, largest_per_cell, _CELL_KEYS, ["id"], counted="rows"
        )
        # Bucket 0 compares sets outside the largest component to all sets; bucket 1, those inside to those outside.
        is_outside_largest = F.col("component") != F.col("largest")
        allowed_sides = F.when(
            is_outside_largest, F.lit([LEFT | RIGHT, RIGHT])
        ).otherwise(F.lit([RIGHT, LEFT]))
        remaining = members.select(
            "*", F.posexplode(allowed_sides).alias("lot", "allowed")
        )
        remaining = store(
            remaining.withColumn("sides", F.expr("sides & allowed")).where(
                "sides != 0"
            ),
            "outsiders",
        )
        return _assign_components(
            components.union(self._linked(remaining).select("id", "root"))
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row, with the smallest id, per `JaccardJoin` component. Rows with a null id are all kept."""
    components = JaccardJoin(documents, threshold, width).components()
    canonical_ids = store(
        components.where("doc_id = component_id").select("doc_id"), "keepers"
    )
    canonical_rows = pack_row(documents, doc_id=F.col("doc_id").cast("long")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return unpack_row(
        canonical_rows.withColumn("repeat", row_number).where("repeat = 1")
    ).union(documents.where("doc_id IS NULL"))
