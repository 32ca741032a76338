"""Remove boilerplate lines shared by many sites, such as cookie notices, share buttons and footers.

Lines are scored by distinct site count rather than raw frequency, since a single site can repeat a
line any number of times. Each task builds a HyperLogLog sketch of the sites per line, and the
sketches are merged in an aggregation, so state per line is bounded regardless of cardinality. Lines
whose estimate is too close to the threshold fall back to an exact distinct count.

This module uses only built-in Spark functions.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import column, deduplicate_by_key, working_tables
from txrisk.skew import broadcast_if_small, fits_broadcast, join_by_key
from txrisk.sources.workspace import materialize

# By default, a line is boilerplate when it appears on at least this many distinct sites.
MIN_SITES = 5

# An estimate is trusted when it is this many standard errors away from the threshold.
SKETCH_ERROR_MARGIN = 6

_WHITESPACE = " \t\r\v\f"
_LINE_KEY = ("doc_id", "line_no")


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 12,
) -> DataFrame:
    """Return the `doc_id` and zero-based `line_no` of lines found on at least `min_sites` sites.

    `site_col` identifies each document's site, with null counted as a site of its own. Lines are
    trimmed before comparison, and blank lines are never boilerplate. Each sketch has
    `2 ** sketch_bits` registers. See `txrisk.llm` for how invalid or duplicate rows are handled.
    """
    return _boilerplate_lines(
        deduplicate_by_key(docs), site_col, min_sites, sketch_bits
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 12,
    count_as: str | None = None,
    spare_whole_texts: bool = False,
) -> DataFrame:
    """Remove every line found by `boilerplate_lines` from each document's `text`.

    No document is dropped: a text containing only boilerplate becomes empty, and a null text stays
    null. With `spare_whole_texts`, a document is left unchanged if its full text appears on at
    least `min_sites` sites, ignoring blank lines and whitespace around lines. If `count_as` is
    given, a column of that name holds the number of removed lines.
    """
    docs = deduplicate_by_key(docs)
    matches = _boilerplate_lines(docs, site_col, min_sites, sketch_bits)
    if spare_whole_texts:
        duplicate_ids = _cross_site_duplicates(docs, site_col, min_sites, sketch_bits)
        matches = matches.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    removals = (
        matches.groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("line_nos"))
        .alias("cuts")
    )
    removals = F.broadcast(removals) if fits_broadcast(matches) else removals
    joined = docs.alias("docs").join(
        removals, F.col("docs.doc_id") == F.col("cuts.doc_id"), "left"
    )

    text = F.col("docs.text")
    line_nos = F.col("cuts.line_nos")
    columns = {name: column(name, "docs") for name in docs.columns}
    cleaned_text = _remove_lines(text, line_nos)
    is_unchanged = line_nos.isNull()
    columns["text"] = F.when(is_unchanged, text).otherwise(cleaned_text)
    if count_as:
        columns[count_as] = F.when(is_unchanged, 0).otherwise(F.array_size(line_nos))
    return joined.select([value.alias(name) for name, value in columns.items()])


def _boilerplate_lines(
    docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    site_key = F.coalesce(
        F.concat(F.lit("+"), column(site_col).cast("string")), F.lit("")
    )
    exploded_lines = F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE))
    with working_tables(docs.sparkSession) as save_result:
        lines = materialize(
            docs.select("doc_id", site_key.alias("site"), exploded_lines)
            .filter(trimmed_line != "")
            .select(*_LINE_KEY, "site", F.unhex(F.md5(trimmed_line)).alias("line_hash"))
        )
        frequent_hashes = materialize(
            _frequent_line_hashes(lines, min_sites, sketch_bits)
        )
        matches = join_by_key(
            lines, frequent_hashes, ["line_hash"], "left_semi", _LINE_KEY
        )
        return save_result(matches.select(*_LINE_KEY))


def _cross_site_duplicates(
    docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the `doc_id` of each document whose full text appears on at least `min_sites` sites.

    Each text is replaced by its single-line digest so the per-line site counting can be reused.
    """
    trimmed = F.transform(
        split_lines(F.col("text")), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    digest = F.md5(F.array_join(F.array_remove(trimmed, ""), "\n"))
    digests = docs.select(
        "doc_id", column(site_col).alias("site"), digest.alias("text")
    )
    return _boilerplate_lines(digests, "site", min_sites, sketch_bits).select("doc_id")


def _frequent_line_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hashes of lines that appear on at least `min_sites` distinct sites."""
    error_margin = 1 + min_sites * SKETCH_ERROR_MARGIN * 1.04 / sqrt(1 << sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("n_sites"))
    candidates = materialize(
        approx_counts.filter(F.col("n_sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + error_margin

    borderline = candidates.filter(~is_above_margin).select("line_hash")
    confirmed = (
        join_by_key(lines, borderline, ["line_hash"], "left_semi", _LINE_KEY)
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(confirmed).select("line_hash")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos)
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the array to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(split_lines(text)), join_remaining_lines)[0]
