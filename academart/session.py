"""Where jobs keep the tables they write.

Jobs write their layers (raw, clean, star, quarantine, stream state) under
one shared folder.  On a cluster that folder is the one the deployment
names in ``spark.checkpoint.dir``, so every executor can read what another
wrote and a lost executor never takes data with it.  Only a local-mode
session with no such setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new
    folder is created for this session and registered as its checkpoint
    directory; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="academart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "checkpoints"))
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A stable folder for outputs derived from ``source_dir``.

    The same source always maps to the same folder, so a rerun replaces
    its earlier outputs instead of piling up new ones.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    name = os.path.basename(source_dir.rstrip("/")) or "source"
    return "/".join([shared_root(spark), "academart", f"{name}-{tag}", *parts])


def materialize(df, by: str | None = None):
    """Write ``df`` once under the shared folder, split by column ``by`` if given, and return it read back.

    Used to cut lineage and to freeze non-deterministic placement (range
    bounds, partition ids) before a plan is read more than once.  Unlike
    ``checkpoint()`` without caching, the plan is computed a single time.
    """
    import uuid

    spark = df.sparkSession
    path = "/".join([shared_root(spark), "academart", "materialized", uuid.uuid4().hex])
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
