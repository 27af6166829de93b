"""Backfill a streaming job from a stored table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import start_of_day
from orderloom.streaming.jobs import StreamJob


def replay(
    job: StreamJob, history: DataFrame, time_column: str, *restart_dates: date
) -> DataFrame:
    """Stream all of ``history`` through ``job`` and return the job's output table.

    Rows are copied to an input folder one period at a time. At each of the ``restart_dates`` the
    job stops and resumes from its checkpoint, as a scheduled job would. To stream a table's files
    in place, without copying them, use ``job.catch_up(job.watch(path))``.
    """
    input_dir = f"{job.folder}/inbox.parquet"
    timestamp = F.col(time_column)
    remaining_df, period_dfs = history, []
    for restart_date in sorted(restart_dates):
        period_dfs.append(remaining_df.filter(timestamp < start_of_day(restart_date)))
        remaining_df = remaining_df.filter(
            timestamp.isNull() | (timestamp >= start_of_day(restart_date))
        )
    for period_df in (*period_dfs, remaining_df):
        period_df.write.mode("append").parquet(input_dir)
        job.catch_up(job.watch(input_dir))
    return job.read()
