"""Rule limits, window sizes and session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    """Detection parameters and their defaults."""

    # Event types the detectors look at, compared exactly.
    event_types: tuple[str, ...] = ("click", "view")
    # More than this many events in one window flags an address.
    request_limit: int = 200
    # More than this many distinct categories in one window flags an address.
    category_limit: int = 5
    # A view more than this many seconds after the latest click flags an address.
    max_gap_seconds: int = 250
    # Window length and slide (the batch interval of the sliding job).
    window_seconds: int = 600
    slide_seconds: int = 30
    # How long a block lasts, in seconds.
    block_seconds: int = 600
    # block_date values below this are epoch seconds written by an older job.
    seconds_cutoff: int = 100_000_000_000


DEFAULTS = Defaults()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset (a
    local session, as in tests) a fresh temporary folder is made and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clickguard-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_name(name: str) -> str:
    """``name`` with an ending that no other run uses."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), new_name(name))


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table in a folder of parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
