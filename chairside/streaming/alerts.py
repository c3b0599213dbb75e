"""No-show alerts from the streamed cancellation report.

A client is alerted on day d when at least ``threshold`` of their no-shows fall
in the ``window_days`` ending on d. Each client's state holds the no-shows seen
so far (row id and day), so repeats of a row count once and a late row can move
the alert earlier. Rows dated after the current alert can never change it and
are dropped from the state, which keeps it small for long-standing clients.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from chairside.functions import name_key, timestamp_ntz
from chairside.sources.exports import EXPORT_SCHEMAS
from chairside.sources.sinks import new_run_id
from chairside.streaming.changes import ChangeTables, newest

ALERT_SCHEMA = "client_key string, alert_date date, no_shows_in_window long"
STATE_SCHEMA = "row_ids array<string>, days array<int>"
_EPOCH = date(1970, 1, 1)


def no_show_rows(cancellations: DataFrame) -> DataFrame:
    """No-shows with a readable date and a known client: (client_key, row_id, day)."""
    ts = timestamp_ntz("appointment_date")
    return cancellations.select(
        name_key("customer").alias("client_key"),
        F.concat_ws("#", "file", F.col("row_idx").cast("string")).alias("row_id"),
        F.datediff(F.to_date(ts), F.lit(_EPOCH)).alias("day"),
        F.lower(F.trim("status")).alias("st"),
    ).where((F.col("st") == "no show") & F.col("day").isNotNull() & F.col("client_key").isNotNull()).drop("st")


def earliest_alert(days: np.ndarray, threshold: int = 3, window_days: int = 90) -> tuple[int, int] | None:
    """Earliest day whose trailing window holds ``threshold`` no-shows, with that count."""
    if len(days) < threshold:
        return None
    d = np.sort(days)
    count = np.searchsorted(d, d, side="right") - np.searchsorted(d, d - (window_days - 1), side="left")
    hits = np.nonzero(count >= threshold)[0]
    if len(hits) == 0:
        return None
    i = hits[0]
    return int(d[i]), int(count[i])


def _update_client(key, batches, state, threshold: int = 3, window_days: int = 90):
    ids, days = ([], []) if not state.exists else (list(state.get[0]), list(state.get[1]))
    seen = set(ids)
    for pdf in batches:
        for rid, day in zip(pdf["row_id"], pdf["day"]):
            if rid not in seen:
                seen.add(rid)
                ids.append(rid)
                days.append(int(day))
    alert = earliest_alert(np.asarray(days, dtype=np.int64), threshold, window_days)
    if alert is not None:
        keep = [i for i, d in enumerate(days) if d <= alert[0]]
        ids, days = [ids[i] for i in keep], [days[i] for i in keep]
    state.update((ids, days))
    if alert is not None:
        yield pd.DataFrame({
            "client_key": [key[0]],
            "alert_date": [_EPOCH + timedelta(days=alert[0])],
            "no_shows_in_window": [alert[1]],
        })


def alerts_from_stream(no_shows: DataFrame) -> DataFrame:
    """The stateful alert operator over a stream of no-show rows (update mode)."""
    return no_shows.groupBy("client_key").applyInPandasWithState(
        _update_client, ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


class AlertTable:
    """The alerts kept under ``root``: the newest one of each client counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = ChangeTables(spark, root)

    def current(self) -> DataFrame:
        """One row for each alerted client."""
        changes = self.tables.read("alerts", StructType.fromDDL(ALERT_SCHEMA))
        return newest(changes, ["client_key"], F.col("batch")).drop("batch")

    def upsert(self, updates: DataFrame) -> None:
        """Add the alerts of one micro-batch."""
        batch = new_run_id()
        self.tables.add("alerts", batch, updates)
        self.tables.finish(batch)


def start_no_show_alerts(
    spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str, files_per_batch: int = 1
):
    """Start the alert stream over cancellation export files landing in ``landing_dir``.

    The per-client state and the processed files live in ``checkpoint_dir``, so
    a restarted query resumes where it stopped. Processes what is present and stops.
    """
    table = AlertTable(spark, table_root)
    rows = (
        spark.readStream.schema(EXPORT_SCHEMAS["cancellation_rows"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return (
        alerts_from_stream(no_show_rows(rows))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch_id: table.upsert(df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
