"""Storage layers (raw, processed, curated): one Parquet directory per dataset.

A dataset has two slots. A write fills the slot that is not in use, and then an empty
marker file with the next version number makes it the current one. A write that fails
leaves the dataset as it was, and a dataset can be rewritten from its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "processed", "curated")
_MARKER = "_version-"


class Lake:
    """Datasets under ``<root>/<layer>/<name>``; every write replaces the dataset whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _version(self, layer: str, name: str) -> int:
        """The number of the current version; 0 if none has been written whole."""
        fs, hpath = self._fs(f"{self.root}/{layer}/{name}")
        if not fs.exists(hpath):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return max((int(n.removeprefix(_MARKER)) for n in names if n.startswith(_MARKER)), default=0)

    def _slot(self, layer: str, name: str, version: int) -> str:
        return f"{self.root}/{layer}/{name}/slot{version % 2}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by=None) -> None:
        """Replace dataset ``name`` of ``layer``, so a rerun leaves exactly one current copy."""
        version = self._version(layer, name) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._slot(layer, name, version))
        fs, marker = self._fs(f"{self.root}/{layer}/{name}/{_MARKER}{version}")
        if not fs.createNewFile(marker):
            raise RuntimeError(f"dataset {name!r} of the {layer} layer was replaced by another job meanwhile")

    def exists(self, layer: str, name: str) -> bool:
        return self._version(layer, name) > 0

    def read(self, layer: str, name: str) -> DataFrame:
        """Read one dataset; an absent dataset is an error naming it."""
        version = self._version(layer, name)
        if not version:
            raise FileNotFoundError(f"dataset {name!r} is not in the {layer} layer at {self.root}")
        return self.spark.read.parquet(self._slot(layer, name, version))

    def datasets(self, layer: str) -> list[str]:
        """Names of the dataset directories of a layer (empty if the layer is absent)."""
        fs, hpath = self._fs(f"{self.root}/{layer}")
        if not fs.exists(hpath):
            return []
        names = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(("_", ".")) and self.exists(layer, name):
                names.append(name)
        return sorted(names)
