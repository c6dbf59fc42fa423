"""SparkSession construction and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "telemetry-spark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Times are epoch milliseconds interpreted in UTC, so the session zone is
    pinned to UTC.  Adaptive execution is on so that joins against small
    lookup tables become broadcasts only after their runtime size is known,
    and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if "spark.sql.shuffle.partitions" not in (conf or {}) and not spark.sparkContext.master.startswith("local"):
        # Start shuffles wide and let adaptive execution coalesce them to the advisory size;
        # a narrow default would make each reducer of a very large shuffle spill heavily.
        wide = max(2048, 4 * spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(wide))
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All date and timestamp derivations in the library assume a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Captures and keyed rows are stored and shuffled at up to a fiftieth of the memory that sorting them takes.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the stored bytes that one task of the jobs run meanwhile scans or fetches; smaller settings stay."""
    before = {key: spark.conf.get(key) for key in TASK_BYTES}
    for key, most in TASK_BYTES.items():
        spark.conf.set(key, str(min(most, _bytes(before[key]))))
    try:
        yield
    finally:
        for key, size in before.items():
            spark.conf.set(key, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor can
    reach.  Only when the setting is absent (a local session, as in tests) is
    a private temporary folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder every executor can reach")
        root = tempfile.mkdtemp(prefix="telemetry-spark-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/telemetry_spark/{job}/{uuid.uuid4().hex}"
