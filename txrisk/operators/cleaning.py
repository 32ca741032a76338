"""Transaction validation, deduplication and data quality reports.

A row is valid if it is complete (no nulls or NaNs), its amount is positive and its customer is
known (a positive id). Valid rows are deduplicated by transaction id, keeping the smallest when
columns are compared in schema order: the earliest row, with ties broken deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import utc_date
from txrisk.functions.numbers import all_true_names, first_true_name
from txrisk.schemas import TRANSACTION_COLUMNS
from txrisk.skew import KeyFilter, fits_broadcast, join_by_key, semi_join
from txrisk.sources import raw_files
from txrisk.sources.workspace import materialize

NON_KEY_COLUMNS = TRANSACTION_COLUMNS[1:]

_NOT_NULL_CHECKS = {name: f"{name} IS NOT NULL" for name in TRANSACTION_COLUMNS}
_NOT_NULL_CHECKS["tx_amount"] += " AND NOT isnan(tx_amount)"

# Conditions that a valid row must satisfy, keyed by rejection reason, in reporting order.
_VALIDATION_RULES = {
    "incomplete": " AND ".join(_NOT_NULL_CHECKS.values()),
    "bad_amount": "tx_amount > 0",
    "bad_customer": "customer_id > 0",
}

_HOUR_24_PATTERN = r"^([^,]*,\d{4}-\d\d-\d\d )24(:\d\d:\d\d,)"


def filter_valid(df: DataFrame) -> DataFrame:
    return df.filter(" AND ".join(_VALIDATION_RULES.values()))


def first_failed_rule() -> Column:
    """Return the name of the first validation rule that a row fails, or null if it is valid."""
    return _first_failed_condition(_VALIDATION_RULES)


def deduplicate_by_id(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the row that sorts first by `columns` for each transaction id.

    Partial aggregation removes duplicates within each task before the shuffle.
    """
    deduplicated = df.groupBy("transaction_id").agg(
        F.min(F.struct(*columns)).alias("row")
    )
    return deduplicated.select("transaction_id", "row.*")


def clean(df: DataFrame) -> DataFrame:
    """Return one valid row per transaction id. Input order and repeats do not affect the result."""
    return deduplicate_by_id(filter_valid(df), NON_KEY_COLUMNS)


def clean_materialized(stored: DataFrame) -> DataFrame:
    """Apply `clean` to a rereadable table, shuffling full rows only for possibly duplicated ids."""
    key = "transaction_id"
    valid_df = filter_valid(stored.select(*TRANSACTION_COLUMNS))
    duplicate_filter = KeyFilter.of(
        valid_df.groupBy(key).count().filter("count > 1"), key
    )
    return duplicate_filter.ruled_out(valid_df).unionByName(
        clean(duplicate_filter.possible(valid_df))
    )


def cleaning_report(df: DataFrame) -> DataFrame:
    """Count the rows removed by each rule and the rows kept, per date."""
    validated = df.select(
        utc_date("tx_datetime").alias("tx_date"), first_failed_rule().alias("fate")
    )
    # Deduplication keeps the earliest row per id, so its date is known without the other columns.
    deduplicated = (
        filter_valid(df)
        .groupBy("transaction_id")
        .agg(F.min("tx_datetime").alias("tx_datetime"))
        .select(utc_date("tx_datetime").alias("tx_date"), F.lit("kept").alias("fate"))
    )
    n_kept = F.count_if(F.col("fate") == "kept")
    return (
        validated.unionByName(deduplicated)
        .groupBy("tx_date")
        .agg(
            (F.count("*") - n_kept).alias("n_rows"),
            *[
                F.count_if(F.col("fate") == rule).alias(f"n_{rule}")
                for rule in _VALIDATION_RULES
            ],
            (F.count_if(F.col("fate").isNull()) - n_kept).alias("n_duplicate"),
            n_kept.alias("n_kept"),
        )
    )


def find_duplicate_conflicts(df: DataFrame) -> DataFrame:
    """Return each duplicated transaction id with the columns that differ between its rows."""
    key = "transaction_id"
    keyed_df = df.dropna(subset=key)
    duplicate_ids = materialize(
        keyed_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if fits_broadcast(duplicate_ids):
        keyed_df = keyed_df.join(F.broadcast(duplicate_ids), key, "left_semi")
    variants = keyed_df.groupBy(*TRANSACTION_COLUMNS).count()
    conflict_checks = {
        c: F.expr(f"count({c}) > 0 AND (count({c}) < count(*) OR min({c}) < max({c}))")
        for c in NON_KEY_COLUMNS
    }
    return (
        variants.groupBy(key)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.array_join(all_true_names(conflict_checks), ",").alias(
                "differing_columns"
            ),
        )
        .filter("n_rows > 1")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning drops, with `reason` and, if incomplete, `bad_column`."""
    typed = raw_files.with_parsed_columns(lines.filter(raw_files.is_data_line()))
    reasons = [
        first_failed_rule().alias("reason"),
        _first_failed_condition(_NOT_NULL_CHECKS).alias("bad_column"),
    ]
    # Invalid lines are identified during the scan, so only their text is materialized.
    # The text of duplicates is read again later.
    line_struct = F.struct(*lines.columns, *reasons)
    rejection = F.when(first_failed_rule().isNotNull(), line_struct).alias("rejection")
    parsed = materialize(typed.select("line_id", *TRANSACTION_COLUMNS, rejection))

    valid_df = filter_valid(parsed)
    retained_line_id = F.min(F.struct(*NON_KEY_COLUMNS, "line_id"))["line_id"].alias(
        "winner"
    )
    duplicate_groups = (
        valid_df.groupBy("transaction_id")
        .agg(retained_line_id, F.count("*").alias("n"))
        .filter("n > 1")
    )
    joined = join_by_key(
        valid_df,
        materialize(duplicate_groups),
        ["transaction_id"],
        spread_by=["line_id"],
    )
    dropped_line_ids = materialize(joined.filter("line_id != winner").select("line_id"))
    duplicates = semi_join(lines, dropped_line_ids, "line_id").withColumn(
        "reason", F.lit("duplicate")
    )
    invalid_df = parsed.dropna(subset="rejection").select("rejection.*")
    return invalid_df.unionByName(duplicates, allowMissingColumns=True)


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each raw file's data line counts by first failed rule, and its time range.

    Duplicates are not checked, so a single scan is enough to find which sender has bad files.
    """
    typed = raw_files.with_parsed_columns(lines.filter(raw_files.is_data_line()))
    is_valid = F.col("fault").isNull()
    valid_ts = F.when(is_valid, F.col("tx_datetime"))
    return (
        typed.withColumn("fault", first_failed_rule())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[
                F.count_if(F.col("fault") == rule).alias(f"n_{rule}")
                for rule in _VALIDATION_RULES
            ],
            F.count_if(is_valid).alias("n_sound"),
            F.min(valid_ts).alias("first_tx"),
            F.max(valid_ts).alias("last_tx"),
        )
    )


def repair_hour_24(lines: DataFrame) -> DataFrame:
    """Rewrite hour 24 as 00 on the same date, and return the repaired lines that are valid."""
    affected = lines.filter(
        raw_files.is_data_line() & F.col("line_text").rlike(_HOUR_24_PATTERN)
    )
    repaired = affected.withColumn(
        "line_text", F.regexp_replace("line_text", _HOUR_24_PATTERN, r"$1\00$2")
    )
    return filter_valid(raw_files.with_parsed_columns(repaired)).select(
        "line_id", *TRANSACTION_COLUMNS
    )


def _first_failed_condition(conditions: dict[str, str]) -> Column:
    return first_true_name(
        {name: F.expr(f"NOT ({sql})") for name, sql in conditions.items()}
    )
