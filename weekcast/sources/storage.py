"""Where jobs keep the tables, models and checkpoints they write.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``, so executors on any node can read what another
wrote and a lost executor never takes a job's only copy with it. Only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import unicodedata

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local run lacks one."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_CONF} to a folder every executor can reach; "
                "jobs store their tables and models there."
            )
        root = tempfile.mkdtemp(prefix="weekcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs; reruns land in the same place."""
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/weekcast/{job}/{digest}"


def path_safe(label: str) -> str:
    """A folder name for a label: a readable slug plus a hash of the exact label.

    Labels that differ only in case, accents or punctuation get different
    folders, and no character of the label can escape the folder.
    """
    base = unicodedata.normalize("NFKD", label)
    base = "".join(ch for ch in base if not unicodedata.combining(ch))
    slug = re.sub(r"[^A-Za-z0-9]+", "-", base).strip("-").lower()[:40] or "segment"
    digest = hashlib.sha1(label.encode("utf-8")).hexdigest()[:10]
    return f"{slug}-{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    The result survives the loss of any executor, unlike a cached copy.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
