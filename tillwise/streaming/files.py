"""Ingest CSV exports as they arrive in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.execution import cached
from tillwise.operators.intake import IngestionStore
from tillwise.sources.exports import list_files, parse_batch
from tillwise.streaming.queries import start_query

FILES_PER_BATCH = 10_000


class FileIngest:
    """Ingests each new export into ``intake`` exactly once, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.intake = IngestionStore(spark, f"{folder}/intake")

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        time_format: str | None = None,
    ) -> StreamingQuery:
        """Watch ``landing_dir``. A file must be complete when it appears under its final name."""

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            # Earlier batches are already committed, so their output is safe to compact.
            self.intake.merge_deliveries(batch_id - 1)
            # The write is idempotent: a batch replayed after a restart overwrites its own output.
            with cached(files_df):
                self.intake.store(parse_batch(files_df, time_format), str(batch_id))

        # The default maxFileAge skips files more than a week older than the newest file seen.
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500000d"
        )
        writer = list_files(reader, landing_dir).writeStream.foreachBatch(process_batch)
        return start_query(self._spark, writer, self._folder, interval)
