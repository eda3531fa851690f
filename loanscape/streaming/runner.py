"""Read a landing directory as a stream and process each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from loanscape.errors import LedgerError
from loanscape.runtime import create_small_df
from loanscape.schema import TABLES
from loanscape.sources.files import FileSystem, make_unique_name
from loanscape.sources.store import Part, TableStore

# Writes one micro-batch to the store and passes the notes (commit metadata) to its final commit.
BatchHandler = Callable[[TableStore, DataFrame, Mapping[str, object]], None]


def read_landing_stream(
    spark: SparkSession, tables_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, oldest file first.

    The table is the landing directory ``<tables_dir>/<table>.parquet``, or one that jobs append to.
    """
    paths = TableStore(spark, tables_dir).link(table).folders
    # The streaming file source accepts one directory or glob, but not a list or a single file path.
    parent = commonprefix(paths).rpartition("/")[0]
    path_glob = (
        f"{parent}/{{{','.join(path.removeprefix(f'{parent}/') for path in paths)}}}"
    )
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files that are a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(path_glob)


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Apply ``handler`` to every available micro-batch of ``stream``, then stop.

    On restart, Spark replays the last batch unless it was checkpointed as complete. The batch id
    in the store's last commit shows whether that batch has already been applied.
    """
    batch_id_key = f"{name}_batch"
    checkpoint_key = f"{name}_checkpoint"
    if checkpoint_key not in store.notes:
        # A reset clears all notes, including this one, so the stream restarts from the beginning.
        store.commit(notes={checkpoint_key: f"_progress/{name}-{make_unique_name()}"})
    checkpoint = f"{store.root}/{store.notes[checkpoint_key]}"
    has_committed_batch = store.notes.get(batch_id_key, -1) >= 0
    if has_committed_batch and not FileSystem(store.spark, checkpoint).exists(
        checkpoint
    ):
        raise LedgerError(
            f"{checkpoint} is gone, so new files cannot be told from applied ones"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(batch_id_key, -1):
            handler(store, batch, {batch_id_key: batch_id})
        elif output_mode != "append":
            # A streaming aggregation only commits its state when the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch_once)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if batch_id_key not in store.notes:
        # No data has arrived yet; process an empty batch to create the tables with their schemas.
        handler(
            store, create_small_df(store.spark, [], stream.schema), {batch_id_key: -1}
        )


def stage_and_finalize_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    finalize: Callable[[TableStore, DataFrame], None],
) -> None:
    """Transform and stage every available micro-batch, then ``finalize`` them together.

    Files written concurrently arrive in arbitrary order, so a result that depends on row order
    cannot be finalized batch by batch. Staging also keeps a batch's cost proportional to its size.
    Rows staged by an interrupted run are finalized by the next, so ``finalize`` must be idempotent.
    """
    staging_table = f"unsettled_{name}"
    created_dirs = []

    def stage_batch(
        store: TableStore, batch: DataFrame, notes: Mapping[str, object]
    ) -> None:
        part = store.write(staging_table, transform(batch))
        created_dirs.extend(part.folders)
        store.commit(append=[part], notes=notes)

    process_available_batches(stream, store, name, stage_batch)
    staged_part = store.link(staging_table)
    if staged_part.folders:
        finalize(store, store.read_part(staged_part))
        store.commit(replace=[Part(staging_table, staged_part.schema)])
    for directory in created_dirs:
        FileSystem(store.spark, directory).remove_tree(directory)
