"""Removing the lines that a site repeats on many of its pages. Only built-in functions are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.skew import skew_join

_PADDING = " \t\r\v\f\N{NO-BREAK SPACE}"


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str,
    page_id: Column | str,
    max_share: float = 0.08,
    min_pages: int = 2,
) -> DataFrame:
    """Drop from each `text` the lines found on more than `max_share` of its host's pages; add `removed_lines`.

    A line counts once per page and must be on at least `min_pages`, since what stands on one page is not
    repeated. Lines are compared by a 64-bit hash, without the whitespace at their ends. Blank lines stay,
    and so does every character of the other lines that stay.

    Every row is a page and is returned, also a repeated row or one with a null id: `page_id` only helps
    to spread copies of a text. Null hosts are one site. A null text stays null, an empty one empty, and
    both count towards the site's pages; a page of nothing but boilerplate becomes empty. The work on a
    text is linear in its lines. An input column named `removed_lines` is replaced; an empty table stays
    empty.
    """
    host, page_id = (
        F.col(column) if isinstance(column, str) else column
        for column in (host, page_id)
    )
    rows = pack_row(
        pages,
        site=F.xxhash64(host),
        page=F.xxhash64(page_id),
        content=F.xxhash64("text"),
    )
    identity = ["site", "page", "content"]
    lines = F.split("row.text", "\n")

    def fingerprint(line: Column) -> Column:
        return F.xxhash64(F.btrim(line, F.lit(_PADDING)))

    hashed = store(
        rows.select(*identity, F.transform(lines, fingerprint).alias("lines")),
        "line-hashes",
    )
    present = hashed.select("site", F.explode(F.array_distinct("lines")).alias("line"))
    counts = (
        present.where(F.col("line") != fingerprint(F.lit("")))
        .groupBy("site", "line")
        .count()
    )
    recurring = store(counts.where(F.col("count") >= min_pages), "recurring-lines")
    totals = hashed.groupBy("site").agg(F.count("*").alias("pages"))
    shares = skew_join(recurring, totals, ["site"], ["line"])
    boilerplate = store(
        shares.where(F.col("count") / F.col("pages") > max_share).drop("pages"),
        "boilerplate",
    )

    placed = hashed.select(*identity, F.posexplode("lines").alias("position", "line"))
    marked = skew_join(
        placed,
        boilerplate,
        ["site", "line"],
        ["page", "content", "position"],
        counted="count",
    )
    removals = marked.groupBy(*identity).agg(F.collect_set("position").alias("removed"))

    # The outer transform names the split text, which would otherwise be split anew for each line.
    def kept(split: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "removed")
        return F.array_join(
            F.transform(positions, lambda position: split[position]), "\n"
        )

    cleaned = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.transform(F.array(lines), kept)[0]
    )
    joined = rows.join(removals, identity, "left")
    return unpack_row(
        joined, text=cleaned, removed_lines=F.zeroifnull(F.array_size("removed"))
    )
