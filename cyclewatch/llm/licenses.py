"""Licence detection for source trees, using only built-in Spark functions.

Headers and licence files are matched to templates by the cosine similarity of their sparse TF-IDF
vectors, computed with a join on terms. A file without its own licence inherits one from the nearest
ancestor folder that contains a licence file, resolved with a join on paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.license_templates import (
    GENERIC_WORDS,
    RIGHTS_RESERVED,
    common_licenses,
)
from cyclewatch.llm.skew import skew_join
from cyclewatch.session import fixed_partitions

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib|mit|bsd|apache))?$"
_LINE_COMMENTS_PATTERN = r"(?m)^[ \t]*+(//|--|[#;%!*'])[^\n]*+(?:\n[ \t]*+\1[^\n]*+)*+"
_BLOCK_COMMENT_PATTERN = (
    r'(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|("{3}|\'{3}).*?(?:\1|\z)'
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s[^\p{L}\p{N}.!?]*+(?=\p{L})"
_VERSION_PATTERN = (
    r"(?:(?:\bversion|\bv\.?)\s*|\b(?=\d\.\d))(\d\d?(?:\.[1-9])?)(?:\.0)?(?!\.?\d)"
)

# The SPDX tag, its expression, and the qualifiers that do not change the base licence.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_EXPRESSION_PATTERN = (
    _SPDX_TAG
    + r"[ \t]*+([(]*+\w[\w.+-]*+(?:[ \t)]++(?:and|or|with)[ \t(]++[\w.+-]++)*+)"
)
_SPDX_QUALIFIER_PATTERN = r"[ \t)]+with[ \t(]+[\w.+-]+|-only\b|-or-later\b"

# Notice kinds: a licence file, free text, or an SPDX expression (identified by its operator).
_AS_FILE = "file"
_AS_PROSE = "prose"
_OPERATORS = ("AND", "OR")

_MOST_INLINED_CUES = 100_000
_MOST_BROADCAST_POSTINGS = 1_000_000
_TERM_COUNT_SHARE = 0.02


def _extract_terms(lower_text: Column) -> Column:
    """Tokenize lower-case text into unigrams and bigrams."""
    normalized = F.replace(lower_text, F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(normalized, F.lit(r"\d+\.\d+|[\p{L}\p{N}]+"), 0)

    def append_bigrams(tokens: Column) -> Column:
        bigrams = F.zip_with(
            tokens,
            F.slice(tokens, 2, F.size(tokens)),
            lambda first, second: F.concat(first, F.lit(" "), second),
        )
        return F.concat(tokens, F.array_compact(bigrams))

    return F.transform(F.array(words), append_bigrams)[0]


def _extract_spdx_expression(lower_text: Column) -> Column:
    """Combine all SPDX tags in the text into one expression, or return an empty string if there are none."""
    expressions = F.array_join(
        F.regexp_extract_all(lower_text, F.lit(_SPDX_EXPRESSION_PATTERN), 1), " and "
    )
    return F.when(
        lower_text.contains(_SPDX_TAG),
        F.regexp_replace(expressions, _SPDX_QUALIFIER_PATTERN, ""),
    ).otherwise("")


def _classify_notice(spdx_expression: Column, is_license_file: Column) -> Column:
    """Return the notice kind. An SPDX expression with mixed operators is treated as AND, the stricter one."""
    operator = F.when(spdx_expression.rlike(r"[ \t)]and[ \t(]"), "AND").otherwise("OR")
    return (
        F.when(is_license_file, _AS_FILE)
        .when(spdx_expression != "", operator)
        .otherwise(_AS_PROSE)
    )


def _extract_passages(
    lower_text: Column,
    spdx_expression: Column,
    is_license_file: Column,
    cue_terms: list[str] | None,
) -> Column:
    """Extract the candidate passages that may state a licence.

    A licence file yields its full text followed by its paragraphs, an SPDX expression yields one tag per
    operand, and any other text yields the segments that contain a cue term.
    """
    # Parsing thousands of literals as SQL is faster than building each one. Terms contain no quotes or backslashes.
    is_cue = F.expr(
        "term -> true"
        if cue_terms is None
        else "term -> term IN ('{}')".format("', '".join(cue_terms))
    )

    def has_cue(text: Column) -> Column:
        return F.call_function("exists", _extract_terms(text), is_cue)

    def split_and_flatten(texts: Column, separator: str) -> Column:
        return F.flatten(F.transform(texts, lambda text: F.split(text, separator)))

    full_text = F.array(lower_text)
    comments = (
        F.regexp_extract_all(lower_text, F.lit(pattern), 0)
        for pattern in (_LINE_COMMENTS_PATTERN, _BLOCK_COMMENT_PATTERN)
    )
    blocks = F.concat(full_text, *comments)
    paragraphs = split_and_flatten(blocks, _PARAGRAPH_BREAK_PATTERN)
    segments = F.concat(
        blocks,
        paragraphs,
        split_and_flatten(paragraphs, _SENTENCE_BREAK_PATTERN),
        F.split(lower_text, "\n"),
    )
    license_file_passages = F.array_distinct(
        F.concat(full_text, F.split(lower_text, _PARAGRAPH_BREAK_PATTERN))
    )
    tags = F.transform(
        F.split(spdx_expression, r"[ \t)]+(?:and|or)[ \t(]+"),
        lambda operand: F.concat(F.lit(_SPDX_TAG), operand),
    )
    return (
        F.when(is_license_file, license_file_passages)
        .when(spdx_expression != "", tags)
        .when(has_cue(lower_text), F.filter(F.array_distinct(segments), has_cue))
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each `term` in each row's lower-case `text`."""

    def count_terms(sorted_terms: Column) -> Column:
        run_starts = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i - 1)), i),
        )

        def build_entry(start: Column, next_start: Column) -> Column:
            count = F.coalesce(next_start, F.size(sorted_terms)) - start
            return F.struct(
                sorted_terms[start].alias("term"), (1 + F.log(count)).alias("tf")
            )

        def build_entries(starts: Column) -> Column:
            return F.zip_with(starts, F.slice(starts, 2, F.size(starts)), build_entry)

        return F.transform(F.array(F.array_compact(run_starts)), build_entries)[0]

    return texts.select(
        *keys,
        F.inline(
            F.transform(
                F.array(F.sort_array(_extract_terms(F.col("text")))), count_terms
            )[0]
        ),
    )


def _extract_versions() -> Column:
    """Extract the distinct version numbers in `text`, dropping any trailing ".0"."""
    return F.array_distinct(F.regexp_extract_all("text", F.lit(_VERSION_PATTERN), 1))


def _is_name() -> Column:
    return F.col("term").rlike(r"^\p{L}[^ ]*$") & ~F.col("term").isin(GENERIC_WORDS)


def _normalized_tfidf(idf: Column, *keys: str) -> Column:
    weight = F.col("tf") * idf
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_inverted_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index with each `term`, its `idf` across licences and its template weights as `postings`."""
    num_licenses = templates.select("license").distinct().count()
    term_frequencies = _compute_term_frequencies(templates, "license", "template")
    document_frequency = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weighted = term_frequencies.withColumn(
        "idf", 1 + F.log((1 + num_licenses) / (1 + document_frequency))
    )
    weighted = weighted.withColumn(
        "template_weight", _normalized_tfidf(F.col("idf"), "license", "template")
    )
    weighted = weighted.withColumn(
        "template_terms", F.count("*").over(Window.partitionBy("license", "template"))
    )
    postings = F.collect_list(
        F.struct("license", "template", "template_weight", "template_terms")
    ).alias("postings")
    return store(
        weighted.groupBy("term", "idf").agg(postings).withColumn("is_name", _is_name()),
        "license-terms",
    )


def _word_length() -> Column:
    return F.when(F.col("term").contains(" "), 0).otherwise(F.length("term"))


def _has_sufficient_overlap(
    shared_term_count: Column, shared_char_count: Column, template_term_count: Column
) -> Column:
    """Check whether a passage and a template overlap enough to count as a match.

    A single word, such as the German "mit", or two very short words can match by chance, so they are
    accepted only if they make up more than half of the template's terms.
    """
    return ((shared_term_count > 1) & (shared_char_count > 4)) | (
        2 * shared_term_count > template_term_count
    )


def _cues(
    index: DataFrame, files: DataFrame, min_similarity: float
) -> list[str] | None:
    """Select cue terms for prefiltering: a passage needs at least one to reach `min_similarity` with any template.

    Cosine similarity is bounded by the norm of the template's weights on the shared terms. Each template's
    most frequent terms can therefore be skipped as long as they cannot produce a match on their own. This
    holds for any term order, so estimating frequencies from a sample of `files` affects only performance.

    Return None if there are too many cues to inline in the query plan. Every passage is then scored, with
    the same result.
    """
    sample = files.select("text").sample(_TERM_COUNT_SHARE, seed=0)
    term_counts = (
        sample.select(F.explode(_extract_terms(F.lower("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    terms = index.join(term_counts, "term", "left").select(
        "term", "count", F.inline("postings")
    )
    frequency_window = Window.partitionBy("license", "template").orderBy(
        F.desc_nulls_last("count"), F.length("term"), "term"
    )
    weight = F.col("template_weight")
    reaches_threshold = (
        F.sqrt(F.sum(weight * weight).over(frequency_window)) >= min_similarity - 1e-6
    )
    overlap_counts = F.count("*").over(frequency_window), F.sum(_word_length()).over(
        frequency_window
    )
    flagged_terms = terms.withColumn(
        "is_cue",
        reaches_threshold
        & _has_sufficient_overlap(*overlap_counts, F.col("template_terms")),
    )
    cue_rows = (
        flagged_terms.where("is_cue")
        .select("term")
        .distinct()
        .take(_MOST_INLINED_CUES + 1)
    )
    return (
        sorted(term for (term,) in cue_rows)
        if len(cue_rows) <= _MOST_INLINED_CUES
        else None
    )


def _compute_cosine_similarities(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute the cosine `similarity` between each distinct `passage` and each `template`.

    Keep only pairs that reach `min_similarity`, overlap sufficiently and share a word that names the licence.
    """
    # Exploding passages into terms multiplies their size, so partitions sized by input bytes would spill.
    distinct_passages = passages.repartition(
        fixed_partitions(passages.sparkSession), "passage"
    ).dropDuplicates(["passage"])
    term_frequencies = _compute_term_frequencies(distinct_passages, "passage")
    if (
        index.agg(F.sum(F.size("postings"))).first()[0] or 0
    ) <= _MOST_BROADCAST_POSTINGS:
        terms = term_frequencies.join(F.broadcast(index), "term", "left")
    else:
        terms = skew_join(term_frequencies, index, ["term"], ["passage"], "left")
    # Out-of-vocabulary terms, such as names or years, get the same minimum IDF as terms found in every template.
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    # Count each squared weight only on the term's first posting, so summing across templates gives the squared norm.
    sum_of_squares = F.sum(F.when(F.zeroifnull("nth") == 0, weight * weight))
    dot_products = (
        terms.select("*", F.posexplode_outer("postings").alias("nth", "posting"))
        .groupBy("passage", "posting.license", "posting.template")
        .agg(
            F.sum(weight * F.col("posting.template_weight")).alias("product"),
            sum_of_squares.alias("squares"),
            _has_sufficient_overlap(
                F.count("*"), F.sum(_word_length()), F.max("posting.template_terms")
            ).alias("is_evidence"),
            F.bool_or("is_name").alias("is_named"),
        )
    )
    similarity = F.round(
        F.col("product") / F.sqrt(F.sum("squares").over(Window.partitionBy("passage"))),
        9,
    )
    scored = dot_products.withColumn("similarity", similarity).where(
        F.col("similarity") >= min_similarity
    )
    return scored.where("is_evidence AND is_named").select(
        "passage", "license", "template", "similarity"
    )


def _find_best_matches(
    notices: DataFrame, templates: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the best-matching `license` and its `similarity` for each distinct `notice`.

    Free text uses the template most similar to any of its passages. Because licences mention one another,
    that rule does not apply to a licence file whose full text matches. Only its title (the first matching
    paragraph) can override the full-text match, which distinguishes near-duplicate licences. Each operand
    of an SPDX tag must match a template exactly.
    """
    passages = notices.select(
        "notice", "kind", F.posexplode("passages").alias("place", "text")
    )
    passages = passages.withColumn("passage", F.unhex(F.md5("text")))
    similarities = store(
        _compute_cosine_similarities(
            passages.select("passage", "text"), index, min_similarity
        ),
        "cosines",
    )
    template_versions = templates.select(
        "license", "template", _extract_versions().alias("template_versions")
    )
    similarities = skew_join(
        similarities, template_versions, ["license", "template"], ["passage"]
    )
    passage_metadata = store(
        passages.withColumn("versions", _extract_versions()).drop("text"), "passages"
    )
    matches = skew_join(passage_metadata, similarities, ["passage"], ["notice"], "left")

    is_tag = F.col("kind").isin(*_OPERATORS)
    is_file = F.col("kind") == _AS_FILE
    both_have_versions = (F.size("versions") > 0) & (F.size("template_versions") > 0)
    is_version_mismatch = both_have_versions & ~F.arrays_overlap(
        "versions", "template_versions"
    )
    is_unknown = is_version_mismatch | is_tag & (F.zeroifnull("similarity") < 1)
    matches = matches.where(is_tag | F.isnotnull("license"))
    matches = matches.withColumn(
        "license", F.when(is_unknown, UNRECOGNISED).otherwise(F.col("license"))
    )

    sort_key = _match_sort_key("similarity")
    position = F.col("place")
    declares_license = is_file & (F.col("license") != RIGHTS_RESERVED)
    full_text_match = F.min(F.when(declares_license & (position == 0), sort_key))
    title_match = F.min(
        F.when(
            declares_license & (position > 0),
            F.struct(position, sort_key.alias("match")),
        )
    )["match"]
    best_match = F.when(
        F.isnotnull(full_text_match), F.least(full_text_match, title_match)
    ).otherwise(F.min(sort_key))
    operands = F.array_distinct(
        F.sort_array(F.collect_list(F.when(is_tag, F.struct(position, "license"))))[
            "license"
        ]
    )
    expression = F.call_function(
        "array_join", operands, F.format_string(" %s ", "kind")
    )
    detected_license = F.when(is_tag, expression).otherwise(best_match["license"])
    similarity = F.when(detected_license != UNRECOGNISED, best_match["similarity"])
    is_top_match = F.zeroifnull("similarity") == F.max(F.zeroifnull("similarity")).over(
        Window.partitionBy("notice", position)
    )
    candidates = (
        matches.repartition("notice")
        .withColumn("counts", is_top_match | ~is_tag)
        .where("counts")
    )
    direct_match = F.struct(
        detected_license.alias("license"), similarity.alias("similarity")
    ).alias("own")
    return candidates.groupBy("notice", "kind").agg(direct_match).drop("kind")


def _match_sort_key(*extra_columns: str) -> Column:
    """Build an ascending sort key for matches.

    Recognised licences sort before rights-reserved and unrecognised notices, then by highest similarity,
    then by name.
    """
    is_fallback = F.col("license").isin(RIGHTS_RESERVED, UNRECOGNISED)
    return F.struct(is_fallback, -F.zeroifnull("similarity"), "license", *extra_columns)


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file as `inherited`, for each `folder` with one in it or an ancestor."""
    folder_licenses = files.where("is_license_file").select(
        F.col("folder").alias("ancestor"), "own.*", "path"
    )
    finding = F.struct("license", "similarity", "path")
    folder_licenses = folder_licenses.groupBy("ancestor").agg(
        F.min_by(finding, _match_sort_key("path")).alias("finding")
    )
    folders = files.where("folder IS NOT NULL").select("folder").distinct()
    folders = folders.select(
        "folder", F.explode(F.sequence(F.lit(0), F.size("folder.steps"))).alias("depth")
    )
    ancestor = F.col("folder").withField(
        "steps", F.slice("folder.steps", 1, F.col("depth"))
    )
    ancestor_licenses = skew_join(
        folders.withColumn("ancestor", ancestor),
        folder_licenses,
        ["ancestor"],
        ["folder"],
    )
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("finding", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the licence of each file in `files` (`repo`, `path`, `text`).

    The `text` column is replaced by `license`, `similarity`, `origin` and `license_path`. `origin` is
    `header`, `license_file` or `inherited`, and `license_path` is the file that states the licence. All
    four are null if no licence is found.

    `templates` (`license`, `text`) may contain full licence texts and defaults to `common_licenses`. A file's
    header is its best-matching line, sentence, paragraph, comment block or full text, regardless of position
    or file length. Only passages that cannot reach `min_similarity` are skipped. "All rights reserved" applies
    only if the file names no licence. A licence file that matches no template, including an empty or null one,
    is `NOASSERTION` and still overrides those in ancestor folders. Ties are broken by licence name, then path.

    A match must share a word that names the licence. SPDX tags take precedence over all other text, and a
    compound tag reports its operands, as in `MIT AND GPL-3.0`. A tag without a template, or an unknown
    version of a known licence, is `NOASSERTION` and does not inherit a licence.

    Paths use `/` or `\\`; empty and `.` segments are ignored. Null `repo` values are treated as one repository.
    A file with a null path inherits nothing, and one with null or empty text has no header. Duplicate rows
    are preserved. Other columns pass through unless they share a name with an output column. Empty input
    returns an empty result.
    """
    templates = common_licenses(files.sparkSession) if templates is None else templates
    templates = (
        templates.select("license", F.lower("text").alias("text")).dropna().distinct()
    )
    templates = store(templates.withColumn("template", F.xxhash64("text")), "templates")
    index = _build_inverted_index(templates)
    spdx_expression = _extract_spdx_expression(F.lower("text"))
    path_segments = F.filter(
        F.split("path", r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.try_element_at(path_segments, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
        F.lit(False),
    )
    parent_segments = F.slice(
        path_segments, 1, F.greatest(F.size(path_segments) - 1, F.lit(0))
    )
    cue_terms = _cues(index, files.where(~is_license_file), min_similarity)
    parsed_files = pack_row(
        # This sample keeps every row. It stops Spark from scanning a local table before the cue list becomes a hash set.
        files.sample(1.0, seed=0),
        path=F.col("path"),
        folder=F.when(
            F.isnotnull("path"),
            F.struct(F.col("repo").alias("repo"), parent_segments.alias("steps")),
        ),
        is_license_file=is_license_file,
        kind=_classify_notice(spdx_expression, is_license_file),
        passages=_extract_passages(
            F.lower("text"), spdx_expression, is_license_file, cue_terms
        ),
    )
    parsed_files = store(
        parsed_files.withColumn("row", F.col("row").dropFields("text")), "headers"
    )
    notice_hash = F.md5(F.concat("kind", F.to_json("passages")))
    parsed_files = parsed_files.withColumns(
        {"notice": notice_hash, "repo": F.col("row.repo")}
    )

    notices = parsed_files.where("passages IS NOT NULL").select(
        "notice", "kind", "passages"
    )
    notices = notices.dropDuplicates(["notice"]).repartition(
        fixed_partitions(files.sparkSession), "notice"
    )
    best_matches = _find_best_matches(notices, templates, index, min_similarity)
    matched_files = skew_join(
        parsed_files.drop("passages"),
        best_matches,
        ["notice"],
        ["repo", "path"],
        "left",
    )
    unrecognised = F.struct(
        F.lit(UNRECOGNISED).alias("license"),
        F.lit(None).cast("double").alias("similarity"),
    )
    direct_match = F.coalesce("own", F.when(F.col("is_license_file"), unrecognised))
    matched_files = store(matched_files.withColumn("own", direct_match), "matched")

    resolved_files = skew_join(
        matched_files,
        _resolve_inherited_licenses(matched_files),
        ["folder"],
        ["repo", "path"],
        "left",
    )
    finding = F.coalesce(F.col("own").withField("path", F.col("path")), "inherited")
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.isnotnull("own"), "header")
        .when(F.isnotnull("inherited"), "inherited")
    )
    return unpack_row(
        resolved_files,
        license=finding.license,
        similarity=finding.similarity,
        origin=origin,
        license_path=finding.path,
    )
