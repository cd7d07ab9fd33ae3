"""The live station board: current availability, kept up to date from the fetch log.

The stream holds one row per station as its state, the newest reading so far, and writes the
whole board after each batch as a new version beside the old ones.  Readers take the newest
complete version.  The state depends on which fetches were read, not on their order or number,
so late and repeated deliveries, other batches and a restart all lead to the same board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velodock.plans.readings import good_bodies, station_board
from velodock.sources.polls import FEED_SOURCE
from velodock.streaming.incremental import FEED_POLLS_SCHEMA
from velodock.tables import STATION_BOARD
from velodock.warehouse import Warehouse


def start_station_board(spark: SparkSession, feeds: DataFrame, feed_polls_path: str, warehouse: Warehouse,
                        checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start updating the board from new files of the station-feed log; returns the query.

    ``checkpoint_path`` holds the files read so far and the stations' state: starting again with it
    goes on where the last run ended.  With ``available_now`` the query ends once all present files
    are read, else it keeps waiting for new ones.  Read the board with
    ``warehouse.read("station_board")``.
    """
    reader = spark.readStream.schema(FEED_POLLS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(feed_polls_path).withColumn("source", F.lit(FEED_SOURCE))

    def publish(board: DataFrame, batch_id: int) -> None:
        warehouse.replace_unpartitioned(STATION_BOARD.name, board)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (station_board(good_bodies(polls, feeds)).writeStream.outputMode("complete")
            .foreachBatch(publish).option("checkpointLocation", checkpoint_path).trigger(**trigger).start())
