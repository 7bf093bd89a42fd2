"""Test harness for running a streaming job one micro-batch at a time."""

from fieldwright.streaming.runner import StreamJob, read_parquet_stream
from fieldwright.tables import FEED
from tests.support.world import write_table


class MicroBatchFeeder:
    """Sends a dataset's feed rows to a job in micro-batches, restarting the job for each batch."""

    def __init__(self, spark, dataset, folder, start):
        self.spark = spark
        self.start = start
        self.inbox = f"{folder}/inbox"
        input_dir = dataset.save(folder / "in")
        self.job = StreamJob(
            input_dir, f"{folder}/target", f"{folder}/checkpoint", period=None
        )
        self.unsent = list(dataset.rows[FEED])

    def send(self, count):
        rows, self.unsent = self.unsent[:count], self.unsent[count:]
        if rows:
            write_table(FEED, rows, f"{self.inbox}/{rows[0]['seq']}.parquet")
        self.start(
            read_parquet_stream(self.spark, self.inbox, FEED.ddl), self.job
        ).awaitTermination()
        return self.job.open_target(self.spark)
