"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "keyflow") -> SparkSession:
    """Build (or reuse) a session with the settings the library expects.

    Without a ``master`` or a number of shuffle partitions, those of
    ``spark-submit`` or of Spark's own settings stay in force. UTC as session
    zone keeps printed timestamps comparable with other tools; the library's
    own time arithmetic does not depend on it.
    """
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if master:
        settings["spark.master"] = master
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return SparkSession.builder.appName(app).config(map=settings).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (the folder a cluster names for
    reliable checkpoints). Only when the setting is absent and the session is
    local, a fresh local folder is created and registered, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running keyflow jobs")
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``.

    Every run gets its own folder, so outputs and stream checkpoints of
    different runs never mix.
    """
    path = f"{checkpoint_root(spark)}/keyflow/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path

