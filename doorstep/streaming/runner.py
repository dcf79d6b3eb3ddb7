"""Run a streaming query over all available input, committing each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from doorstep.operators.joins import attach
from doorstep.session import stage
from doorstep.sinks.output import Output, write_table


def process_available_batches(
    stream_df: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, str], object],
    append: bool = False,
) -> None:
    """Call ``write_batch(batch_df, batch_dir)`` for each new micro-batch and commit that directory.

    The checkpoint is stored alongside the output, so the next call resumes where this one finished
    or failed. The output records its last batch ID atomically with each commit, so a batch that is
    replayed after a restart is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, since computing a batch is what commits the state store.
        batch_df = stage(batch_df)
        if batch_id > output.last_batch():
            with (output.appending if append else output.replacing)(
                batch_id
            ) as batch_dir:
                write_batch(batch_df, batch_dir)

    (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert_totals(
    totals_df: DataFrame, output: Output, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the output table on ``keys`` and return that table."""

    def upsert_batch(updates_df: DataFrame, batch_dir: str) -> None:
        unchanged_df = attach(
            output.read(totals_df.schema), updates_df.select(*keys), keys, "left_anti"
        )
        write_table(
            unchanged_df.unionByName(updates_df).hint("rebalance"), f"{batch_dir}/data"
        )

    process_available_batches(totals_df, output, upsert_batch)
    return output.read(totals_df.schema)
