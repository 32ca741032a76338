from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import ingest
from txrisk.operators import cleaning
from txrisk.sources import raw_files
from txrisk.sources.dataset import Dataset
from txrisk.sources.workspace import new_scratch_path


def parse_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files into typed rows, keeping every data line and nulling malformed fields."""
    return raw_files.read_files(spark, Dataset(spark, data_dir).restore_files())


def clean_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the raw files and return the written rows."""
    files = Dataset(spark, data_dir).restore_files()
    return ingest.clean_files(spark, files, new_scratch_path(spark, "clean"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw lines dropped by cleaning, with source locations and reasons."""
    lines_path = Dataset(spark, data_dir).path("tx_file_lines")
    return ingest.reject_lines(
        spark, lines_path, new_scratch_path(spark, "rejected-lines")
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid and invalid line counts and the time range of each raw file."""
    return cleaning.build_file_report(Dataset(spark, data_dir).read("tx_file_lines"))


def repair_hour_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover transactions that cleaning drops only because hour 00 is written as 24."""
    return cleaning.repair_hour_24(Dataset(spark, data_dir).read("tx_file_lines"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete transactions with positive amounts and known customers, deduplicated by ID."""
    return cleaning.clean(Dataset(spark, data_dir).read("card_transactions"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule per date."""
    return cleaning.cleaning_report(Dataset(spark, data_dir).read("card_transactions"))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and the columns with conflicting values."""
    return cleaning.find_duplicate_conflicts(
        Dataset(spark, data_dir).read("card_transactions")
    )


def merge_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the arrivals into the clean table and return it with each row's merge outcome."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "clean")
    ingest.clean_table(spark, dataset.path("card_transactions"), table_path)
    return ingest.merge_arrivals(spark, dataset.path("tx_arrivals"), table_path)


def time_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the clean transactions, sorted by time and numbered from 1."""
    transactions_path = Dataset(spark, data_dir).path("card_transactions")
    return ingest.export_in_time_order(
        spark, transactions_path, new_scratch_path(spark, "export")
    )
