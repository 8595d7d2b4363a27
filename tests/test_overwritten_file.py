"""Test streaming from an overwritten file and recovery from simulated storage errors."""

import gzip

import pytest

from stockhouse.sources.arrow_files import ArrowFiles
from stockhouse.sources.overwritten_file import OverwrittenFileSource
from stockhouse.streaming import runner
from tests.support import day, deliver

TEXT = (
    '\ufeffproduct_id,product_name\r\nP,"two\nlines"\n\nQ,หม้อ 🔥\r\nR,"broken\nS,'
    + "long " * 30
)


def _read_blocks(path, block_bytes: int) -> tuple[list, str]:
    source = OverwrittenFileSource({"path": f"file:{path}", "block_bytes": block_bytes})
    reader = source.streamReader(None)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    return [
        row for partition in partitions for row in reader.read(partition)
    ], source.schema()


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 26, 27, 28, 1000])
def test_blocks_split_on_line_boundaries_and_cover_the_file(tmp_path, block_bytes):
    blocks = [
        row[-1]
        for row in _read_blocks(
            deliver(tmp_path / "feed.csv", TEXT, day(1)), block_bytes
        )[0]
    ]
    assert b"".join(blocks) == TEXT.encode() and all(
        block.endswith(b"\n") for block in blocks[:-1]
    )


def test_stream_restarts_after_checkpoint_access_error(spark, tmp_path):
    deliver(tmp_path / "line.txt", "line", day(1))
    (tmp_path / "_checkpoint").mkdir()
    blocking_file = tmp_path / "_checkpoint" / "sources"
    attempts = []
    batch_ids = []

    def start_query():
        attempts.append(blocking_file.unlink() if attempts else blocking_file.touch())
        return runner.start_with_checkpoint(
            str(blocking_file.parent),
            spark.readStream.text(str(tmp_path)),
            lambda _, batch_id: batch_ids.append(batch_id),
        )

    runner.run_with_restarts(spark, start_query)
    assert (len(attempts), batch_ids) == (2, [0])


def test_workers_inherit_s3_config_from_session(spark):
    # The endpoint and credentials are dummy values.
    settings = {
        "endpoint": "http://store.invalid:9000",
        "endpoint.region": "made-up",
        "access.key": "id",
        "secret.key": "made-up",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    try:
        for name, value in settings.items():
            hadoop_conf.set(f"fs.s3a.{name}", value)
        store = ArrowFiles.of(spark)
    finally:
        for name in settings:
            hadoop_conf.unset(f"fs.s3a.{name}")
    filesystem, path = store.locate("s3a://bucket/a file")
    assert (filesystem.region, path, store.s3_options["endpoint_override"]) == (
        "made-up",
        "bucket/a file",
        settings["endpoint"],
    )
    assert "made-up" not in repr(store)
