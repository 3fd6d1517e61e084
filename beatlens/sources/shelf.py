"""Caches for tables derived from the inputs, so that each is built once and reused."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from beatlens.runtime import LazyValue, materialize, once
from beatlens.sources.inputs import Inputs
from beatlens.sources.tables import read_table, get_table_metadata, write_table

TableBuilder = Callable[[], DataFrame]


class TableCache:
    """A session-scoped cache that checkpoints ``costly`` tables and leaves the others lazy."""

    def get(
        self,
        name: str,
        sources: Sequence[str],
        build: TableBuilder,
        costly: bool = False,
    ) -> DataFrame:
        """Return the table ``name``. On a cache miss, ``build`` derives it from ``sources``."""
        return self._slot(name).fill(lambda: self._fetch(name, sources, build, costly))

    @once
    def _slot(self, name: str) -> LazyValue:
        return LazyValue()

    def _fetch(
        self, name: str, sources: Sequence[str], build: TableBuilder, costly: bool
    ) -> DataFrame:
        return materialize(build()) if costly else build()


class PersistentTableCache(TableCache):
    """Persists each table in ``folder`` and rebuilds it only if its source files have changed.

    Sources are fingerprinted only once, so use a new instance per run. ``force`` always rebuilds.
    """

    def __init__(self, inputs: Inputs, folder: str, force: bool = False):
        self.folder = folder
        self._inputs = inputs
        self._force = force

    def stamp(self, sources: Iterable[str]) -> dict[str, str | None]:
        """Return the source fingerprints to store under ``inputs`` in a table's metadata."""
        return {source: self._fingerprint(source) for source in sources}

    def is_current(self, metadata: Mapping) -> bool:
        """Return whether the fingerprints in a table's metadata match the current source files."""
        fingerprints = metadata.get("inputs")
        has_fingerprints = bool(fingerprints) and all(fingerprints.values())
        return (
            not self._force
            and has_fingerprints
            and fingerprints == self.stamp(fingerprints)
        )

    @once
    def _fingerprint(self, source: str) -> str | None:
        return self._inputs.fingerprint(source)

    def _fetch(
        self, name: str, sources: Sequence[str], build: TableBuilder, costly: bool
    ) -> DataFrame:
        spark = self._inputs.spark
        path = f"{self.folder}/{name}"
        if self.is_current(get_table_metadata(spark, path)):
            return read_table(spark, path)
        metadata = {"inputs": self.stamp(sources)}
        return write_table(build(), path, notes=metadata)


class ReadOnlyTableCache(TableCache):
    """Reads tables written by ``PersistentTableCache`` without checking freshness or rebuilding."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _fetch(
        self, name: str, sources: Sequence[str], build: TableBuilder, costly: bool
    ) -> DataFrame:
        return read_table(self._spark, f"{self._folder}/{name}")
