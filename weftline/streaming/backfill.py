"""Backfill a streaming job by replaying historical tables in arrival order."""

from pyspark.sql import DataFrame

from weftline.jobs.batches import arrival_period
from weftline.sources import files
from weftline.sources.text_output import staged_output
from weftline.streaming.job import StreamJob


def backfill(job: StreamJob, *source_dfs: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay each table as a stream into ``job``, in ``n_batches`` equal periods of ``arrived_at``.

    Each period's files are moved to the input directory once the job has processed the previous period.
    They are stored under the job's root, so an interrupted backfill resumes where it left off. Returns the
    job's result.
    """
    spark = job.spark
    backfill_dir = f"{job.store.root}/backfill"
    if not files.exists(spark, backfill_dir):
        period = arrival_period(source_dfs, n_batches).alias("_period")
        with staged_output(spark, backfill_dir) as staging:
            for source_idx, source_df in enumerate(source_dfs):
                source_df.select("*", period).write.partitionBy("_period").parquet(
                    f"{staging}/waiting/{source_idx}"
                )
                files.make_folder(spark, f"{staging}/released/{source_idx}")

    streams = [
        spark.readStream.schema(source_df.schema).parquet(
            f"{backfill_dir}/released/{source_idx}", recursiveFileLookup=True
        )
        for source_idx, source_df in enumerate(source_dfs)
    ]
    for period_idx in range(n_batches):
        for source_idx in range(len(source_dfs)):
            pending_dir = f"{backfill_dir}/waiting/{source_idx}/_period={period_idx}"
            if files.exists(spark, pending_dir):
                files.move(
                    spark,
                    pending_dir,
                    f"{backfill_dir}/released/{source_idx}/{period_idx}",
                )
        job.start(*streams).awaitTermination()
    return job.result()
