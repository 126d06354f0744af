"""Table store: where the warehouse tables and the saved model live.

A :class:`Warehouse` ties one raw-feed folder to one output folder. Every write
of a table or model makes a new version folder; readers take the newest version
that was committed. So a job stopped half way leaves the table as it was, tables
can be rewritten from themselves, and DataFrames read earlier, also by other
sessions, keep their files. Versions are never deleted by the library; old ones
may be removed when no job uses them.

Writing a table and reading it back also cuts the lineage: later stages start
from committed files, not from a recomputation of every earlier step.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sitescope.session import ensure_checkpoint_dir, warehouse_dir
from sitescope.sources.feeds import read_feed

_PACKAGE_DIR = Path(__file__).resolve().parent.parent


def _code_digest() -> str:
    """Digest of the library's own source, so that tables written by another
    version of the code are never mistaken for current ones."""
    h = hashlib.sha1()
    sources = (p for p in _PACKAGE_DIR.rglob("*.py") if p.relative_to(_PACKAGE_DIR).parts[0] != "llm")   # text only
    for path in sorted(sources):
        h.update(path.relative_to(_PACKAGE_DIR).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()


# Tables that gather what several loads brought. They outlive changes of the code.
DURABLE_TABLES = ("property_upserts", "competitor_upserts", "listing_status", "property_fact_history",
                  "competitor_rollup_stream", "current_listings", "listings_stream_quarantine",
                  "listing_predictions")


def default_root(spark: SparkSession, raw_dir: str, digest: str = CODE_DIGEST) -> str:
    """Output folder for one raw-feed folder under the session's warehouse; one
    for each ``digest`` of the code.

    ``spark.sitescope.warehouse`` overrides the base folder.
    """
    base = spark.conf.get("spark.sitescope.warehouse", None) or warehouse_dir(spark)
    raw = raw_dir.rstrip("/")
    local = raw if "://" in raw else os.path.abspath(raw)
    key = hashlib.sha1(f"{local}|{digest}".encode()).hexdigest()[:12]
    name = os.path.basename(raw) or "feeds"
    return f"{base.rstrip('/')}/sitescope/{name}-{key}"


class Warehouse:
    """Raw feeds in, committed tables out, for one dataset.

    ``feeds`` replaces some of the raw feeds, such as by the rows known at some time."""

    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None,
                 feeds: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.root = (root or default_root(spark, raw_dir)).rstrip("/")
        # models, stream states and gathered tables, which no code change may hide
        self.durable_root = (root or default_root(spark, raw_dir, "durable")).rstrip("/")
        self._builders: dict[str, Callable[[Warehouse], DataFrame]] = {}
        self.models: dict[str, object] = {}
        self._feeds = dict(feeds or {})

    # raw feeds -------------------------------------------------------------
    def feed(self, name: str, *, keep_nan: bool = False) -> DataFrame:
        if name in self._feeds:
            return self._feeds[name]
        return read_feed(self.spark, self.raw_dir, name, keep_nan=keep_nan)

    # tables ----------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.durable_root if name in DURABLE_TABLES else self.root}/tables/{name}"

    def stream_path(self, name: str) -> str:
        """Folder of a stream's progress and state."""
        return f"{self.durable_root}/streams/{name}"

    def model_path(self, name: str) -> str:
        """The newest saved version of a model; its metadata is written last."""
        folder = f"{self.durable_root}/models/{name}"
        return self.newest(folder, "metadata/_SUCCESS") or f"{folder}/none"

    def new_model_path(self, name: str) -> str:
        return self.new_version(f"{self.durable_root}/models/{name}")

    def scratch_path(self, name: str) -> str:
        return f"{self.root}/work/{name}"

    def new_version(self, folder: str) -> str:
        """A version folder that sorts after all those made before."""
        return f"{folder}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def folders(self, folder: str, name: str, marker: str = "_SUCCESS") -> list[str]:
        """The folders under ``folder`` whose name matches and that hold ``marker``."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/{marker}")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [str(f.getPath()).removesuffix(f"/{marker}") for f in files.globStatus(pattern) or []]

    def newest(self, folder: str, marker: str = "_SUCCESS") -> str | None:
        """The newest version under ``folder`` that holds ``marker``."""
        return max(self.folders(folder, "v*", marker), default=None)

    def has(self, name: str) -> bool:
        return self.newest(self.path(name)) is not None

    def has_model(self, name: str) -> bool:
        return self.newest(f"{self.durable_root}/models/{name}", "metadata/_SUCCESS") is not None

    def read(self, name: str) -> DataFrame:
        version = self.newest(self.path(name))
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.path(name)}")
        return self.spark.read.parquet(version)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return what was written."""
        version = self.new_version(self.path(name))
        df.write.parquet(version)
        return self.spark.read.parquet(version)

    def register(self, name: str, builder: Callable[[Warehouse], DataFrame]) -> None:
        self._builders[name] = builder

    def table(self, name: str) -> DataFrame:
        """The committed table ``name``, built first if it is missing."""
        if not self.has(name):
            self.write(name, self._builders[name](self))
        return self.read(name)

    def sql(self, query: str, tables: tuple[str, ...] = ()) -> DataFrame:
        """Run Spark SQL over committed tables, each registered as a temporary
        view under its own name (built first if missing)."""
        for name in tables:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def checkpoint_dir(self) -> str:
        return ensure_checkpoint_dir(self.spark, f"{self.root}/checkpoints")
