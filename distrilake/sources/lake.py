"""Where the lake zones live.

The root is the Spark setting ``spark.distrilake.root``.  When it is unset
the zones go under ``<spark.checkpoint.dir>/distrilake``, the shared folder
the cluster already names for reliable checkpoints.  Only a local-mode
session with neither setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_KEY = "spark.distrilake.root"


def lake_root(spark: SparkSession) -> str:
    """The folder under which the lake zones are written (see the module docstring)."""
    root = spark.conf.get(ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        root = f"{checkpoint.rstrip('/')}/distrilake"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="distrilake-")
    else:
        raise RuntimeError(
            f"Set {ROOT_KEY} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    spark.conf.set(ROOT_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{lake_root(spark)}/_checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def escape_partition(value: str) -> str:
    """A value as Spark spells it in a ``key=value`` partition folder name."""
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in special else ch for ch in value)


def source_id(folder: str) -> str:
    """A short digest that stands for an export folder, from its absolute path."""
    where = folder if "://" in folder else os.path.abspath(folder)
    return hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:16]


class Lake:
    """Paths of the zones of one lake root.

    ``bronze``, ``silver``, ``gold`` and ``warehouse`` hold the medallion
    layers; ``audit`` the append-only logs; ``streams`` the streaming sinks
    and their checkpoints.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def bronze(self, *parts: str) -> str:
        return self.path("bronze", *parts)

    def silver(self, *parts: str) -> str:
        return self.path("silver", *parts)

    def gold(self, *parts: str) -> str:
        return self.path("gold", *parts)

    def warehouse(self, *parts: str) -> str:
        return self.path("warehouse", *parts)

    def audit(self, *parts: str) -> str:
        return self.path("audit", *parts)

    def streams(self, *parts: str) -> str:
        return self.path("streams", *parts)

    def for_source(self, zone: str, table: str, folder: str) -> str:
        """A table fed from one export folder: ``<zone>/<table>/source=<id>``.

        Two export folders never share state, while rerunning one folder keeps
        using its own table.
        """
        return self.path(zone, table, f"source={source_id(folder)}")

    def scratch(self, name: str) -> str:
        """A new folder name under the lake for one run's intermediate data."""
        return self.path("_runs", f"{name}-{uuid.uuid4().hex[:12]}")
