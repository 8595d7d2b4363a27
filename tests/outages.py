"""Fault injection helpers for testing recovery from job crashes and executor loss."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from stockhouse.sources.tables import Table
from stockhouse.sources.warehouse import Warehouse


class PowerCutError(RuntimeError):
    pass


@dataclass(frozen=True)
class FlakyWarehouse(Warehouse):
    """Warehouse that crashes the job after each new commit, so it fails once between any two consecutive commits."""

    survived: set = field(default_factory=set)

    def table(self, name: str) -> Table:
        table = super().table(name)

        def inject_crash(write: Callable) -> Callable:
            def write_and_crash(rows, run_key, *args, **kwargs):
                result = write(rows, run_key, *args, **kwargs)
                if (name, run_key) not in self.survived:
                    self.survived.add((name, run_key))
                    raise PowerCutError
                return result

            return write_and_crash

        table.append, table.rewrite = inject_crash(table.append), inject_crash(
            table.rewrite
        )
        return table


def retry_until_done(job: Callable):
    """Retry a job after each simulated crash, for up to 20 attempts in total."""
    for _ in range(20):
        try:
            return job()
        except PowerCutError:
            continue
        except StreamingQueryException as error:
            if PowerCutError.__name__ not in str(error):
                raise
    raise AssertionError("the job makes new commits on every restart")


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval between failures grows exponentially so that every job eventually completes.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output_until_stopped() -> None:
        interval = 0.1
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.1

    fault_injector = threading.Thread(target=drop_shuffle_output_until_stopped)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
