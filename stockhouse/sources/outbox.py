"""Notification outbox with idempotent writes and at-least-once delivery.

A checkpointed file stream over the outbox copies each new message into ``unsent_messages``, where it
stays until a send succeeds. Draining the outbox therefore reads only new and previously failed messages.
"""

import logging
import urllib.request
from collections.abc import Callable, Iterator
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.messages import push_payload
from stockhouse.operators.joins import unseen
from stockhouse.session import add_package_to_worker_path
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import runner

SENT = "sent"
REJECTED = "rejected"
UNREACHABLE = "unreachable"
ACCEPTED_STATUS = 200

# Takes a message ID and JSON payload and returns the status code and response body.
# Runs on the executors and raises if there is no response.
Sender = Callable[[str, str], tuple[int, str]]


class Outbox:
    """The message queue for the warehouse's notification recipient."""

    def __init__(self, warehouse: Warehouse):
        self.recipient = warehouse.recipient
        self._warehouse = warehouse
        self._unsent = warehouse.table("unsent_messages")
        self.messages = warehouse.table("outbox")
        self.receipts = warehouse.table("outbox_receipts")

    def post(self, messages_df: DataFrame, run_key: str) -> dict:
        """Enqueue each row's ``body`` unless this run has already posted.

        If there is no ``message_id`` column, IDs are generated from the run key. Extra columns are stored
        with the messages and are available through ``self.messages.written(run_key)``.
        """
        if "message_id" not in messages_df.columns:
            row_id = F.monotonically_increasing_id().cast("string")
            messages_df = messages_df.withColumn(
                "message_id", F.concat(F.lit(f"{run_key}#"), row_id)
            )
        recipient = F.lit(self.recipient)
        outbox_df = messages_df.withColumns(
            {"recipient": recipient, "payload": push_payload(recipient, F.col("body"))}
        )
        return self.messages.append(
            outbox_df.withColumn("is_fresh", F.lit(True)), run_key
        )

    def post_text(self, body: str, run_key: str) -> dict:
        """Enqueue a single message with ``post``."""
        return self.post(self.messages.row(message_id=run_key, body=body), run_key)

    def offer(self, messages_df: DataFrame, run_key: str) -> dict:
        """Enqueue the messages not queued by an earlier run, one per ``message_id``. Scans all stored IDs."""
        return self.post(
            unseen(messages_df, self.messages.read(), ["message_id"]), run_key
        )

    def pending(self) -> DataFrame:
        """Return the ``message_id`` and ``payload`` of all unsent messages."""
        self._drop_sent()
        self._collect("outbox", self.messages.location)
        if self.messages.seed:
            self._collect("outbox_source", self.messages.seed, maxFileAge="9999d")
        return self._unsent.read().distinct()

    def deliver(self, sender: Sender, connections: int = 8) -> dict:
        """Try to send each pending message once, store a receipt, and return the sent and failed counts.

        A receipt records the status and response, or the error if there was no response. Failed messages
        stay pending, and nothing is written if none are pending. At most ``connections`` sends run
        concurrently. A task lost before its receipts are stored resends its messages when retried.
        """

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def try_send(message_id: str, payload: str) -> tuple[int | None, str]:
                try:
                    return sender(message_id, payload)
                except Exception as error:
                    logging.getLogger("stockhouse.outbox").warning(
                        "%s not sent: %r", message_id, error
                    )
                    return None, str(error) or type(error).__name__

            for batch in filter(len, batches):
                statuses, responses = zip(
                    *(try_send(**message) for message in batch.to_pylist())
                )
                batch = batch.append_column("status", pa.array(statuses, pa.int32()))
                yield batch.append_column("answer", pa.array(responses, pa.string()))

        pending_df = self.pending()
        if not pending_df.inputFiles():
            return {"rows_written": 0, "sent": 0, "failed": 0}

        add_package_to_worker_path(pending_df.sparkSession)
        drain_no = self._last_drain() + 1
        is_accepted = F.col("status").eqNullSafe(ACCEPTED_STATUS)
        responses_df = pending_df.repartition(connections, "message_id").mapInArrow(
            send_batches, "message_id string, payload string, status int, answer string"
        )
        receipts_df = responses_df.select(
            "message_id",
            F.lit(drain_no).alias("drain_no"),
            F.when(is_accepted, SENT)
            .when(F.isnull("status"), UNREACHABLE)
            .otherwise(REJECTED)
            .alias("outcome"),
            "status",
            F.when(~is_accepted, F.col("answer")).alias("reason"),
        )
        counts = {"sent": F.count_if(is_accepted), "failed": F.count_if(~is_accepted)}
        report = self.receipts.append(
            receipts_df, f"drain/{drain_no}", counts, {"drain": {"number": drain_no}}
        )
        self._drop_sent()
        return {name: report[name] for name in ("rows_written", *counts)}

    def _last_drain(self) -> int:
        return (self.receipts.latest_note("drain") or {}).get("number", 0)

    def _drop_sent(self) -> None:
        """Remove the messages sent by the last drain from ``unsent_messages``, unless already removed."""
        if (drain_no := self._last_drain()) and not self._unsent.report(
            run_key := f"drain/{drain_no}"
        ):
            self._unsent.rewrite(
                _exclude_sent(
                    self._unsent.read(), self.receipts.written(run_key)
                ).distinct(),
                run_key,
            )

    def _collect(self, stream_name: str, path: str, **options: str) -> None:
        """Append messages from new files under ``path`` to ``unsent_messages``.

        Only ``post`` sets ``is_fresh``. Other messages, such as copies written by compaction, are checked against
        the receipts. So is the first micro-batch, which replays everything if the checkpoint was lost.
        """

        def process_batch(batch_df: DataFrame, run_key: str) -> None:
            if (
                runner.parse_batch_id(run_key) == 0
                or not batch_df.filter(F.isnull("is_fresh")).isEmpty()
            ):
                batch_df = _exclude_sent(batch_df, self.receipts.read())
            self._unsent.append(batch_df.drop("is_fresh"), run_key)

        reader = self._warehouse.spark.readStream.schema(
            "message_id string, payload string, is_fresh boolean"
        )
        # Use a glob pattern so that the path can be missing or point to a single file.
        stream_df = reader.options(recursiveFileLookup=True, **options).parquet(
            f"{path[:-1]}[{path[-1]}]"
        )
        runner.start(
            self._warehouse, stream_name, stream_df, process_batch
        ).awaitTermination()


def _exclude_sent(messages_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    return messages_df.join(
        receipts_df.filter(F.col("outcome") == SENT), "message_id", "left_anti"
    )


def make_log_sender() -> Sender:
    """Create a sender that only writes to the executor logs, for trial runs."""

    def send(message_id: str, payload: str) -> tuple[int, str]:
        logging.getLogger("stockhouse.outbox").info("%s: %s", message_id, payload)
        return ACCEPTED_STATUS, ""

    return send


def webhook_sender(url: str, token: str, timeout_seconds: float = 10) -> Sender:
    """Create a sender that POSTs each payload to ``url`` with a bearer token."""

    def send(message_id: str, payload: str) -> tuple[int, str]:
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")

    return send
