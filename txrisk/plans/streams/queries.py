from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.jobs import ingest, serving
from txrisk.operators import events
from txrisk.settings import LATEST_VERSION, STAGING_VERSION, utc
from txrisk.sources.dataset import Dataset
from txrisk.sources.pacing import UNLIMITED_TRIGGER_OPTIONS, MESSAGES_PER_CORE
from txrisk.sources.tables import read_table
from txrisk.sources.topics import ArchiveSource, FolderTopic, Source
from txrisk.sources.workspace import new_scratch_path
from txrisk.streaming import monitoring, refresh, replay, scoring, transactions

ROLLOUT_AT = utc("2022-12-01")

# Minimum number of batches a table is split into when replayed as a stream.
NUM_DELIVERIES = 3
