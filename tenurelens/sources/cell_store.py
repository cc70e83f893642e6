"""The serving store on disk: reads skip what they don't need, merges rewrite what they touch.

Cells are dealt into buckets by a hash of their row key and lie sorted by key inside each
bucket, with a bloom filter per row group.  A read of some keys opens their buckets only,
and there the row groups that may hold them.

Every merge writes the buckets it touches to a folder of its own and then a new manifest,
a small table that names each bucket's current folder.  Readers follow the newest
committed manifest, so they switch in one step, and files of other buckets stay as they
are.  A merge that fails leaves nothing that readers would find.  One writer at a time
may merge into a store.  Folders of earlier versions are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.operators.cells import CELL_COLUMNS, CELL_KEY, upsert_cells
from tenurelens.sources.storage import current_generation, generation_path, list_children, publish_generation

CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"

# A store starts with one bucket for this many cells, and at least MIN_BUCKETS.
CELLS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 8
# Up to this many keys are looked up by value; more are matched by a join.
PUSHED_KEYS = 100
# Values of one IN test that Spark hands to the Parquet reader one by one.
PUSHED_TOGETHER = 10

FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.bloom.filter.enabled#row_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class CellStore:
    """One store folder.  `max_versions` is how many versions of a cell merges keep."""

    def __init__(self, spark: SparkSession, root: str, max_versions: int | None = 1):
        self.spark, self.root, self.max_versions = spark, root.rstrip("/"), max_versions

    @property
    def _manifests(self) -> str:
        return f"{self.root}/manifest"

    def version(self) -> int | None:
        """The number of the newest complete version; None for a store without one."""
        return current_generation(self.spark, self._manifests)

    def _folders(self, version: int | None = None) -> tuple[int, dict[int, str]]:
        """The number of buckets, and the folder of each bucket that has cells."""
        version = version or self.version()
        if version is None:
            raise FileNotFoundError(f"no complete cell store under {self.root}")
        rows = self.spark.read.parquet(generation_path(self._manifests, version)).collect()
        return rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows if r["folder"]}

    def _open(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return self.spark.read.schema(CELL_SCHEMA).parquet(*folders)

    def read(self, version: int | None = None) -> DataFrame:
        """All cells of the newest version, or of an earlier one."""
        return self._open([f for _, f in sorted(self._folders(version)[1].items())])

    def cells_of(self, keys: DataFrame) -> DataFrame:
        """The cells whose row_key occurs in `keys`; null keys match nothing."""
        buckets, folders = self._folders()
        wanted = keys.select("row_key").where("row_key is not null").distinct()
        few = wanted.select("row_key", _bucket(buckets).alias("bucket")).limit(PUSHED_KEYS + 1).collect()
        if len(few) > PUSHED_KEYS:
            touched = {r[0] for r in wanted.select(_bucket(buckets)).distinct().collect()}
            return self._open([folders[b] for b in sorted(touched & set(folders))]).join(wanted, "row_key", "left_semi")
        names, hit = sorted(r["row_key"] for r in few), F.lit(False)
        for at in range(0, len(names), PUSHED_TOGETHER):
            hit = hit | F.col("row_key").isin(names[at:at + PUSHED_TOGETHER])
        return self._open([folders[b] for b in sorted({r["bucket"] for r in few} & set(folders))]).where(hit)

    def merge(self, updates: DataFrame, seed: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
        """Merge `updates` by the rules of `upsert_cells` and return the store's new version.

        A store without a version starts from the cells in `seed`; later merges ignore
        `seed` and `buckets`.  Without updates a store with a version stays at it.
        """
        if self.version() is None:
            base = self._open([]) if seed is None else seed
            count, folders = buckets or max(MIN_BUCKETS, -(-base.count() // CELLS_PER_BUCKET)), {}
            touched = set(range(count))
        else:
            count, folders = self._folders()
            touched = {r[0] for r in updates.select(_bucket(count)).distinct().collect()}
            if not touched:
                return self.read()
            base = self._open([folders[b] for b in sorted(touched & set(folders))])
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        merged = upsert_cells(base, updates, self.max_versions).select(*CELL_COLUMNS, _bucket(count).alias("bucket"))
        # Ranges of whole keys split a row with very many cells over several files.
        order = ("bucket", *CELL_KEY, "version")
        merged.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").options(**FILE_OPTIONS).parquet(folder)
        written = {int(n.removeprefix("bucket=")): f"{folder}/{n}" for n in list_children(self.spark, folder) if n.startswith("bucket=")}
        current = {b: f for b, f in folders.items() if b not in touched} | written
        manifest = [(b, count, current.get(b)) for b in range(count)]
        publish_generation(self.spark.createDataFrame(manifest, "bucket int, buckets int, folder string").coalesce(1), self._manifests)
        return self.read()


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")

