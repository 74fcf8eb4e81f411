"""Tables that grow by segments and are committed together.

A load appends its rows to any number of tables, each as a new sorted segment. One
manifest then names every segment of every table, so readers see all of a load or
nothing of it, wherever a writer stops. Segments are merged in tiers: FAN_IN of one
tier become one of the next, so a row is rewritten only a few times however many loads
follow, and a small load writes little more than its own rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termweave.sources import stored

FAN_IN = 4


class Load:
    """The tables at ``location`` as they stand, and the rows that one load adds to them.

    ``number`` counts loads from 0. Nothing is visible to others before ``commit``, which fails
    if another load was committed in between.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.version, text = stored.read_manifest(spark, location)
        self.tables: dict[str, list[dict]] = json.loads(text) if text else {}
        self.number = 0 if self.version is None else self.version + 1

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """All rows of a table, those appended by this load included; none if it has no segment."""
        return self._rows(self.tables.get(table, []), schema)

    def _rows(self, segments: list[dict], schema: StructType | str) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[segment["path"] for segment in segments])

    def append(self, table: str, rows: DataFrame, order: list[str], merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Write ``rows`` as a segment sorted by ``order`` and return them as written.

        ``merge`` reduces the rows of several segments to what readers still need of them.
        """
        segments = self.tables.setdefault(table, [])
        segments.append(self._write(table, rows, order, tier=0))
        written = self._rows(segments[-1:], rows.schema)
        while merge and len(segments) >= FAN_IN and len({s["tier"] for s in segments[-FAN_IN:]}) == 1:
            merged = self._write(table, merge(self._rows(segments[-FAN_IN:], rows.schema)), order, segments[-1]["tier"] + 1)
            segments[-FAN_IN:] = [merged]
        return written

    def _write(self, table: str, rows: DataFrame, order: list[str], tier: int) -> dict:
        path = f"{self.location}/{table}/{uuid.uuid4().hex}"
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
        return {"tier": tier, "path": path}

    def commit(self) -> int:
        """Show everything appended since the start of this load, in one step."""
        return stored.commit_manifest(self.spark, self.location, json.dumps(self.tables), self.version)
