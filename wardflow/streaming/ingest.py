"""Incrementally ingest discharge files from the landing directory into Bronze."""

from pyspark.sql import DataFrame

from wardflow.plans.bronze import ingest_discharges
from wardflow.plans.lakehouse import BRONZE, Lakehouse
from wardflow.sources.landing import LandingFolder, UnparsableFileError, taken_in
from wardflow.streaming.feed import catch_up


def ingest_new_files(
    lake: Lakehouse, landing: LandingFolder, files_per_batch: int = 50_000
) -> None:
    """Append the records of all files that have landed since the last run, ingesting each file exactly once.

    The stream reads files with an explicit all-string schema, and values from unknown columns go to
    the rescue column. The checkpoint tracks processed files; if a micro-batch is replayed after a
    crash, files already in Bronze are skipped.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        try:
            parsed_batch = taken_in(batch_df)
        except UnparsableFileError:
            # Fall back to a batch load of the directory, since a micro-batch cannot skip an unparsable file.
            parsed_batch = None
        ingest_discharges(lake, landing, parsed_batch)

    catch_up(landing.arrivals(files_per_batch), lake.checkpoint(BRONZE), ingest_batch)
