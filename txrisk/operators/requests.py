"""Batch implementation of the prediction service over a table of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.model import Model
from txrisk.operators.events import decode_requests
from txrisk.operators.running import with_running_totals

SCRAPE_INTERVAL_SECONDS = 30


def answer(requests: DataFrame, model: Model) -> DataFrame:
    """Add `accepted` and either `transaction_id` and `prediction` or the rejection `reason`."""
    is_valid = F.col("valid")
    error_messages = F.transform(
        "faults", lambda err: F.concat_ws(" ", err.error_kind, err.field_name)
    )
    return model.with_margin(decode_requests(requests), "_margin").select(
        *requests.columns,
        is_valid.alias("accepted"),
        F.when(is_valid, F.col("transaction_id")).alias("transaction_id"),
        F.when(is_valid, (F.col("_margin") > 0).cast("double")).alias("prediction"),
        F.array_join(error_messages, ", ").alias("reason"),
    )


def get_field_errors(requests: DataFrame) -> DataFrame:
    """Return one row per validation error, using the field name 'body' for malformed requests."""
    errors = decode_requests(requests).select("request_id", F.inline("faults"))
    return errors.fillna({"field_name": "body"})


def compute_counter_scrapes(
    responses: DataFrame, interval_seconds: int = SCRAPE_INTERVAL_SECONDS
) -> DataFrame:
    """Compute the predicted-fraud counter at the end of each scrape interval that has requests."""
    scrape_at = clock.add_seconds(
        clock.truncate_to_interval("received_at", interval_seconds), interval_seconds
    )
    interval_counts = responses.groupBy(scrape_at.alias("scrape_at")).agg(
        F.count("*").alias("n_requests"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.count_if(F.col("prediction") == 1).alias("n_predicted_fraud"),
    )
    running_counts = with_running_totals(
        interval_counts, [], ["scrape_at"], ["n_predicted_fraud"]
    )
    fraud_total = F.col("running_n_predicted_fraud").alias("fraud_total")
    return running_counts.select(*interval_counts.columns, fraud_total)
