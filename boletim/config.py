"""Where jobs keep their tables, read from the Spark session.

``spark.checkpoint.dir`` names a folder every executor can reach; lineage
cuts and the lake live under it unless ``boletim.lake.root`` names
another one. The warehouse is reached over JDBC at ``boletim.warehouse.url``
(with optional ``boletim.warehouse.user`` / ``.password`` / ``.driver``);
the default is an embedded in-memory Derby database, which only works
when every task runs in the driver's JVM (local mode).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "boletim.lake.root"
WAREHOUSE_URL_KEY = "boletim.warehouse.url"
DEFAULT_WAREHOUSE_URL = "jdbc:derby:memory:boletim;create=true"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); a session in
    local mode without one gets a fresh temporary folder, since all its
    tasks share the machine."""
    sc = spark.sparkContext
    value = _conf(spark, "spark.checkpoint.dir") or sc.getCheckpointDir()
    if not value and _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers."""
    return (_conf(spark, LAKE_ROOT_KEY) or f"{shared_dir(spark)}/lake").rstrip("/")


def warehouse_options(spark: SparkSession) -> tuple[str, dict[str, str], int | None]:
    """JDBC url, connection properties and write parallelism of the
    warehouse (``boletim.warehouse.writePartitions``; one for the embedded
    database, whose writers serialise on the table)."""
    url = _conf(spark, WAREHOUSE_URL_KEY)
    if not url and not _is_local(spark):
        raise RuntimeError(f"{WAREHOUSE_URL_KEY} is not set: executors cannot reach an in-memory database")
    url = url or DEFAULT_WAREHOUSE_URL
    props: dict[str, str] = {}
    for name in ("user", "password", "driver"):
        value = _conf(spark, f"boletim.warehouse.{name}")
        if value:
            props[name] = value
    embedded = url.startswith("jdbc:derby:")
    if embedded and "driver" not in props:
        props["driver"] = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    parts = _conf(spark, "boletim.warehouse.writePartitions")
    write_partitions = int(parts) if parts else (1 if embedded else None)
    return url, props, write_partitions
