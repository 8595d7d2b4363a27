"""PyArrow file access for Python workers, which cannot use Hadoop's file systems."""

from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Arrow's S3 options to the equivalent Hadoop S3A config keys.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


@dataclass(frozen=True)
class ArrowFiles:
    """Resolves shared mount, HDFS, S3 and GCS URIs to Arrow file systems. Serializable for use in tasks."""

    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "ArrowFiles":
        """Create an instance with the endpoint and credentials in the session's ``spark.hadoop.fs.s3a`` settings."""
        hadoop_conf = spark._jsc.hadoopConfiguration()
        options = {
            name: value
            for name, conf_key in _S3_SETTINGS.items()
            if (value := hadoop_conf.get(conf_key))
        }
        return cls(
            options
            if hadoop_conf.getBoolean("fs.s3a.connection.ssl.enabled", True)
            else options | {"scheme": "http"}
        )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified Hadoop URI to an Arrow file system and a path within it."""
        scheme, _, path = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return fs.FileSystem.from_uri(uri)
