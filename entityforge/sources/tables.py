"""The folder that entity outputs go to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from entityforge.errors import DefinitionError

OUTPUT_DIR_CONF = "entityforge.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder under which entity outputs are written.

    Taken from the session setting ``entityforge.output.dir`` when present,
    else from the cluster's checkpoint folder (``spark.checkpoint.dir``),
    which every executor can reach. Only a local-mode session with neither
    setting gets a fresh folder of its own, since on a single machine a
    local folder is shared by every task; on a cluster the setting is
    required.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="entityforge-")
        sc.setCheckpointDir(os.path.join(local, "checkpoints"))
        spark.conf.set(OUTPUT_DIR_CONF, local)
        return local
    raise DefinitionError(
        f"no output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def entity_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` publishes its entities. Each run replaces those of the run before."""
    return os.path.join(output_root(spark), job)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, unique to this run.

    For what a run writes besides entities. It never mixes with the files of
    an earlier, possibly interrupted run, and nothing an
    earlier run made has to be removed.
    """
    return os.path.join(output_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")
