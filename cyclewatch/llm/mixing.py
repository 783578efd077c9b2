"""Mix sources to target weights using systematic sampling (Madow, 1949).

The documents of a source are assigned consecutive intervals whose lengths equal their expected copy
counts. All intervals are shifted by one random offset, and a document is emitted once for each integer
in its interval, so its copy count is the expected value rounded up or down. Documents are ordered from
short to long, so rounding errors cancel and the sampled word count differs from the target by at most
about one long document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.skew import skew_join, sum_before
from cyclewatch.session import SHUFFLE_PARTITIONS

_SIZE_CLASSES_PER_DOUBLING = 32


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign a `weight` to each `source` round-robin, with sources in code point order and nulls last."""
    sources = documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    partitioned = sources.repartitionByRange("unnamed", "source").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = store(partitioned, "sources").withColumn("one", F.lit(1))
    ranked = sum_before(partitioned, [], ["range"], ["unnamed", "source"], "one")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[F.col("before") % len(weight_cycle)].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add `target` by allocating the budget by weight and redistributing any excess over a source's cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * budget_per_weight >= cap)
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * budget_per_weight, cap)
            )
        budget_per_weight = max(
            budget_per_weight,
            (total_size * share - (capped_size or 0.0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _group() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("group")


def _compute_document_sizes(
    documents: DataFrame, size: Column | None, *extra_columns: Column
) -> DataFrame:
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    return store(
        documents.select(
            F.col("doc_id").alias("doc_id"),
            _group(),
            size.alias("size"),
            *extra_columns,
        ),
        "sizes",
    )


def _sample_copy_counts(
    document_sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    if share < 0 or max_repeats < 0:
        raise ValueError("The share and the number of repeats must not be negative")
    weight = F.col("weight").cast("double")
    weights = weights.where((weight > 0) & (weight < float("inf")))
    weights = weights.groupBy(_group()).agg(F.max(weight).alias("weight"))
    sources = (
        document_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "group", "left")
    )
    sources = _with_targets(
        store(sources.fillna(0.0, "weight"), "source-sizes"), share, max_repeats
    )

    # Slices are contiguous hash ranges, so their number affects parallelism but not the sort order.
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    num_slices = int(document_sizes.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bucketed = document_sizes.withColumns(
        {
            "size_class": F.floor(
                F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING
            ),
            "slice": F.shiftright(doc_hash, 64 - num_slices.bit_length()),
            "lot": doc_hash,
            "one": F.lit(1),
        }
    )
    # Expected copies are constant within a source, so the prefix sum is an exact row count times that value.
    sort_columns = [
        "lot",
        *(name for name in document_sizes.columns if name != "group"),
    ]
    ranked = sum_before(
        bucketed, ["group"], ["size_class", "slice"], sort_columns, "one"
    )
    ranked = store(ranked.select(*document_sizes.columns, "before"), "places")
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size"))
    base_copies = F.floor(expected_copies)
    fraction = expected_copies - F.floor(expected_copies)
    offset = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit("offset"), "group"), 11
    ) / float(2**53)
    extra_copies = F.floor((F.col("before") + 1) * fraction + offset) - F.floor(
        F.col("before") * fraction + offset
    )
    return skew_join(ranked, sources, ["group"], ["before"]).withColumn(
        "copies", base_copies + F.least(extra_copies, F.lit(1))
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The output columns are `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    A budget of `share` times the total size is allocated according to `weights` (`source`, `weight`). Size
    is measured in words unless `size` is given. Each target is capped at `max_repeats` times its source's
    size. The result is deterministic for the same rows and seed, and even a very large source is
    distributed across many tasks.

    A null source is treated like any other. A source with no positive weight or with size 0 gets no copies;
    one with multiple weights uses the largest. Null text has size 0, and long text is not truncated. Rows
    with the same id, source and size, including nulls, are separate documents with one output row each.
    Other columns are not read. Empty input returns an empty plan.
    """
    return _sample_copy_counts(
        _compute_document_sizes(documents, size), weights, share, max_repeats, seed
    ).select("doc_id", "group.source", "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per document copy, numbered from 1 in `copy`.

    Texts are shuffled once, before they are replicated. Exact duplicate rows have their copy counts
    summed and share one `copy` sequence. An input column named `copy` is overwritten.
    """
    values = [F.struct("*")[name] for name in documents.columns]
    content_hash = F.xxhash64(
        *(F.struct(F.isnull(value), value.cast("string")) for value in values)
    )
    sampled = _sample_copy_counts(
        _compute_document_sizes(documents, size, content_hash.alias("content")),
        weights,
        share,
        max_repeats,
        seed,
    )
    join_key = F.struct(F.col("doc_id").alias("doc_id"), "content").alias("key")
    copy_counts = (
        sampled.where("copies > 0")
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    rows = (
        pack_row(documents, doc_id=F.col("doc_id"), content=content_hash)
        .select(join_key, "row")
        .join(copy_counts, "key")
    )
    replicated = rows.dropDuplicates(["key"]).select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return unpack_row(replicated, copy=F.col("copy"))
