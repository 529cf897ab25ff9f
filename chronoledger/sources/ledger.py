"""Several versioned tables that change together, step by step.

The tables lie in one folder. New versions are written first; an entry of the ledger then names the
version of every table that counts, so readers see all changes of a step or none. Entries also
tell which steps of a run are finished: a run that was stopped goes on with the step it was at, from
the same tables as before.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import versioned

_ENTRY = re.compile(r"^(\d{6,})\.json$")


class TableSet:
    """The tables of a folder as its newest ledger entry has them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._fs, self._folder = versioned._fs(spark, f"{self.root}/_ledger")
        names = [s.getPath().getName() for s in self._fs.listStatus(self._folder)] if self._fs.exists(self._folder) else []
        self._number = max((int(m.group(1)) for m in map(_ENTRY.match, names) if m), default=0)
        self._entry = {"tables": {}, "run": None, "steps": []}
        if self._number:
            stream = self._fs.open(self._path(f"{self._number:06d}.json"))
            try:
                self._entry = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def version(self, name: str) -> str | None:
        """Folder of the version of a table that counts."""
        own = self._entry["tables"].get(name)
        return own and f"{self.root}/{name}/{own}"

    def read(
        self, name: str, schema: T.StructType, start: DataFrame | None = None, buckets: Iterable[int] | None = None
    ) -> DataFrame:
        """A table's content; ``start`` (by default no rows) if it was never written."""
        path = self.version(name)
        if path is None:
            return start if start is not None else self.spark.createDataFrame([], schema)
        return versioned.read_version(self.spark, path, schema, buckets)

    def commit(self, versions: dict[str, str], run: str | None = None, step: str | None = None) -> None:
        """Make new versions of some tables count, all at once, and mark a step of a run as finished."""
        tables = self._entry["tables"] | {name: path.rsplit("/", 1)[1] for name, path in versions.items()}
        steps = self._entry["steps"] if run == self._entry["run"] else []
        entry = {"tables": tables, "run": run, "steps": [*steps, step]}
        # The entry gets its name when it is whole; of two writers, the second one fails.
        draft, final = self._path(f"draft-{uuid.uuid4().hex}"), self._path(f"{self._number + 1:06d}.json")
        out = self._fs.create(draft)
        try:
            out.write(bytearray(json.dumps(entry).encode()))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"{self.root} was changed by another run")
        self._entry, self._number = entry, self._number + 1

    def step(self, run: str, name: str, change: Callable[[], dict[str, str]]) -> None:
        """Do a step of a run, unless it is finished: ``change`` writes new versions and returns them by table."""
        if run != self._entry["run"] or name not in self._entry["steps"]:
            self.commit(change(), run, name)

    def superseded(self, names: Iterable[str]) -> list[str]:
        """Folders of all other versions of some tables, finished or not."""
        return [
            path
            for name in names
            for _, path, _ in versioned._versions(self.spark, f"{self.root}/{name}")
            if path.rsplit("/", 1)[1] != self._entry["tables"].get(name)
        ]
