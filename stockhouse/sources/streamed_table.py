"""A table whose current rows are stored in the state store of the stream that maintains it."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from stockhouse.session import STATE_STORE_SETTINGS, with_settings
from stockhouse.sources.sections import CURRENT, includes_section
from stockhouse.sources.tables import Table

# Root folder for streaming checkpoints, alongside the table folders.
STREAMS_FOLDER = "_streams"

_STATE_OWNER_KEY = "held_by"


def held_by(
    checkpoint: str, batch_id: int, columns: Sequence[str], **reader_options: str
) -> dict:
    """Build commit metadata that locates the current rows in the state store as of ``batch_id``.

    ``columns`` are the SQL expressions that select the table's columns from the state.
    """
    options = reader_options | {"batchId": batch_id}
    return {
        _STATE_OWNER_KEY: {
            "checkpoint": checkpoint,
            "columns": list(columns),
            "options": options,
        }
    }


class StreamedTable(Table):
    """A table that unions its Parquet rows with the streaming state as of the last commit, for consistent reads.

    If another job rewrites the current rows, the stream loses ownership of them.
    """

    def holder(self) -> str | None:
        """Return the checkpoint that owns the current rows, relative to ``STREAMS_FOLDER``, or ``None``."""
        return (self.latest_note(_STATE_OWNER_KEY) or {}).get("checkpoint")

    def stored(self, sections: Collection[str] | None = None) -> DataFrame:
        """Read only the rows stored in Parquet files."""
        return super().read(sections)

    def read(self, sections: Collection[str] | None = None) -> DataFrame:
        stored_df = self.stored(sections)
        state_owner = self._note(self._last_read, _STATE_OWNER_KEY)
        return (
            stored_df.unionByName(self._held(**state_owner))
            if state_owner and includes_section(sections, CURRENT)
            else stored_df
        )

    def rewrite(
        self,
        df: DataFrame,
        run_key: str,
        sections: Collection[str] | None = None,
        counts: Mapping[str, Column] | None = None,
        notes: dict | None = None,
    ) -> dict:
        owner_reset = (
            {_STATE_OWNER_KEY: None}
            if includes_section(sections, CURRENT) and self.holder()
            else {}
        )
        return super().rewrite(
            df, run_key, sections, counts, owner_reset | (notes or {})
        )

    def _held(self, checkpoint: str, columns: list[str], options: dict) -> DataFrame:
        checkpoint_path = (
            f"{self.location.rpartition('/')[0]}/{STREAMS_FOLDER}/{checkpoint}"
        )
        return (
            with_settings(self.spark, STATE_STORE_SETTINGS)
            .read.load(checkpoint_path, "statestore", **options)
            .selectExpr(*columns)
        )
