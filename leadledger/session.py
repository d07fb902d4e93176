"""Session helpers: where jobs keep checkpoints and written tables.

Jobs that write tables, and streams that keep state, need a folder every
executor can reach. It is the folder the cluster names in
``spark.checkpoint.dir``; this module reads it, and invents one only for a
single-machine ``local[...]`` session.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; registers it for ``checkpoint()``.

    On a cluster it raises when neither ``spark.checkpoint.dir`` nor the
    context's checkpoint folder is set: a machine-local fallback would break
    there. A ``local[...]`` session gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        # The context stores its checkpoints in a per-application subfolder;
        # our tables live beside it.
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        # A single-machine session: its own scratch folder is shared by all
        # of its executor threads.
        folder = tempfile.mkdtemp(prefix="leadledger-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write tables or keep stream "
        "state need a folder shared by all executors"
    )


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A location for tables written by a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "leadledger", *parts)


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, for results read several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
