"""A rating fact stored by event month, built from batches that can be taken back.

Layout under ``<root>``:

* ``added/<folder>/`` holds the rows of one batch, as they came;
* ``data/<folder>/event_month=<YYYY.M>/`` holds merged months;
* ``ledger/`` holds one committed row per applied batch (its name, its
  version, the months it has rows in and where they are) and one per merge
  (the months it rewrote and where).

A month keeps the rows of all batches, also those that a later version has
replaced; ``_current`` marks the rows that count. Within a key (user, item,
time) those are the rows of the highest version. Applying a batch again
takes its old rows back, so a repaired file leaves nothing behind and
the ratings it had replaced count again.

Applying a batch writes its own rows only; appending its ledger row, a
single-file write, is the commit. A batch stopped before the commit leaves no
visible rows, and the ledger tells a restarted run where to resume. ``merge``
then rewrites the months that the old and new rows of all batches since the
last merge fall in, once for all of them (the key includes the event time, so a
key never spans months). Until then, readers merge those months themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time import year_month
from marquee.schemas import FACT_RATING

MONTH = "event_month"
UNDATED = "undated"
VERSION = "_version"
SPREAD = (MONTH, "item", "user_id", "event_timestamp")
# Version of rows present before any delivery; every other text sorts after it.
BASE_VERSION = ""
# So many folders may hold current months before they are folded into one.
MOST_FOLDERS = 24

LEDGER_SCHEMA = "seq long, batch_name string, version string, content string, holds array<string>, folder string, months array<string>, added string"
FACT_COLUMNS = [f.name for f in FACT_RATING.fields]
BATCH_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_RATING.fields) + f", _batch string, {VERSION} string, {MONTH} string"


class RatingFactStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list | None = None

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def ledger(self) -> DataFrame:
        if not self._exists(self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def _committed(self) -> list:
        """Ledger entries in commit order, read once per store object (one small row per batch)."""
        if self._entries is None:
            self._entries = sorted(self.ledger().collect(), key=lambda r: r["seq"])
        return self._entries

    def applied(self) -> list[str]:
        """Names of the committed batches, in commit order."""
        return [r["batch_name"] for r in self._committed()]

    def batches(self) -> dict[str, dict]:
        """The last ledger row of each committed batch, by name."""
        return {r["batch_name"]: r.asDict() for r in self._committed()}

    def waiting(self) -> int:
        """How many batches were applied since the last merge."""
        merges = [at for at, r in enumerate(self._committed(), 1) if not r["added"]]
        return len(self._committed()) - max(merges, default=0)

    def _last_merges(self) -> dict[str, dict]:
        """For each merged month, the ledger row of the merge that holds it."""
        return {month: r.asDict() for r in self._committed() for month in r["months"]}

    def _unmerged(self) -> set[str]:
        """Months that a batch applied since their last merge has, or had, rows in."""
        months: set[str] = set()
        held: dict[str, list[str]] = {}
        for r in self._committed():
            if r["added"]:
                months |= {*r["holds"], *held.get(r["batch_name"], [])}
            held[r["batch_name"]] = r["holds"]
            months -= {*r["months"]}
        return months

    def _stored(self, months: Collection[str]) -> DataFrame:
        """The months as they were last merged, with ``_current``."""
        by_merge: dict[str, list[str]] = {}
        for month, r in self._last_merges().items():
            if month in months:
                by_merge.setdefault(r["folder"], []).append(month)
        # The declared schema keeps month names as text ('2014.10' is not a number).
        schema = f"{BATCH_SCHEMA}, _current boolean"
        return reduce(DataFrame.unionByName, (self.spark.read.schema(schema).parquet(folder).where(F.col(MONTH).isin(held)) for folder, held in by_merge.items()),
                      self.spark.createDataFrame([], schema))

    def _added(self, batch: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(BATCH_SCHEMA).parquet(batch["added"])

    def batch(self, name: str) -> DataFrame:
        """The rows that a batch brought when it was last applied."""
        return self._added(self.batches()[name])

    def _merged(self, months: Collection[str], to_write: bool = False) -> DataFrame:
        """The months with all batches in them, ``_current`` marked anew.

        Rows are dealt out once, by month and key. Each task then has whole
        keys, while a month or a product holding most of the rows is still
        split across many tasks. Rows ``to_write`` are dealt out by ranges, so
        that each task has few months; finding the ranges takes a pass of its own.
        """
        merges = {m: r for m, r in self._last_merges().items() if m in months}
        last = {r["batch_name"]: r for r in self._committed() if r["holds"] or r["added"]}
        rows = self.spark.createDataFrame([], BATCH_SCHEMA)
        for folder, seq in {r["folder"]: r["seq"] for r in merges.values()}.items():
            held = [m for m, r in merges.items() if r["folder"] == folder]
            again = [name for name, r in last.items() if r["added"] and r["seq"] > seq]
            rows = rows.unionByName(self.spark.read.schema(BATCH_SCHEMA).parquet(folder).where(F.col(MONTH).isin(held) & ~F.col("_batch").isin(again)))
        for r in last.values():
            held = [m for m in r["holds"] if m in months and (m not in merges or merges[m]["seq"] < r["seq"])]
            if r["added"] and held:
                rows = rows.unionByName(self._added(r).where(F.col(MONTH).isin(held)))
        dealt = rows.repartitionByRange(*SPREAD) if to_write else rows.repartition(*SPREAD)
        every = dealt.groupBy(*SPREAD, "rating", VERSION).agg(F.min("_batch").alias("_batch"))
        return every.withColumn("_current", F.col(VERSION) == F.max(VERSION).over(Window.partitionBy(*SPREAD)))

    def rows(self, months: Collection[str] | None = None) -> DataFrame:
        """The rows that count, of all months or the given ones, with their version and month."""
        unmerged = self._unmerged()
        wanted = {*self._last_merges(), *unmerged} if months is None else {*months}
        rows = self._stored(wanted - unmerged)
        if wanted & unmerged:
            rows = rows.unionByName(self._merged(wanted & unmerged))
        return rows.where("_current").drop("_current", "_batch")

    def current(self) -> DataFrame:
        """The rating fact as committed: ``user_id, item, rating, event_timestamp``."""
        return self.rows().select(*FACT_COLUMNS)

    def query(self) -> str:
        """SQL for the rating fact as last merged, over the months' own files."""
        by_folder: dict[str, list[str]] = {}
        for month, r in self._last_merges().items():
            if self._exists(f"{r['folder']}/{MONTH}={month}"):
                by_folder.setdefault(r["folder"], []).append(month)
        columns = ", ".join(FACT_COLUMNS)
        parts = [f"SELECT {columns} FROM parquet.`{folder}/{MONTH}={{{','.join(months)}}}` WHERE _current" for folder, months in by_folder.items()]
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT_RATING.fields)
        return " UNION ALL ".join(parts) or f"SELECT {empty} WHERE false"

    def _commit(self, batch_name: str, version: str, content: str | None, holds: list[str], folder: str, months: list[str], added: str | None = None) -> None:
        """Append a ledger row: a single-file write, after which the batch or merge is visible."""
        seq = max((r["seq"] for r in self._committed()), default=-1) + 1
        entry = self.spark.createDataFrame([(seq, batch_name, version, content, holds, folder, months, added)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)
        self._entries = None

    def _write(self, rows: DataFrame) -> str:
        """Write merged rows by month into a new folder."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(MONTH).parquet(folder)
        return folder

    def apply(self, batch_name: str, batch: DataFrame, version: object = BASE_VERSION, version_col: str | None = None, content: str | None = None) -> list[str]:
        """Replace what the batch held before by ``batch`` (the fact columns) and commit.

        ``version`` (its text) places the batch among the others; with ``version_col``
        each row carries its own. Equal rows of one version count once. ``content``
        is a short text to tell this delivery from another. Returns the months that it changes.
        """
        version = str(version)
        stamp = F.col(version_col) if version_col else F.lit(version)
        rows = batch.select(*FACT_COLUMNS, F.lit(batch_name).alias("_batch"), stamp.cast("string").alias(VERSION))
        rows = rows.withColumn(MONTH, F.coalesce(year_month(F.col("event_timestamp")), F.lit(UNDATED)))
        added = f"{self.root}/added/{uuid.uuid4().hex}"
        # Repeated rows stay: merging counts them once, so they need no shuffle of their own.
        rows.write.mode("errorifexists").parquet(added)
        holds = sorted(r[MONTH] for r in self._added({"added": added}).select(MONTH).distinct().collect())
        before = self.batches().get(batch_name)
        self._commit(batch_name, version, content, holds, "", [], added)
        return sorted({*holds, *(before["holds"] if before else [])})

    def merge(self) -> None:
        """Rewrite the months that the batches applied since the last merge have changed, and no others."""
        months = sorted(self._unmerged())
        if months:
            self._commit("", BASE_VERSION, None, [], self._write(self._merged(months, to_write=True)), months)

    def compact(self, most_folders: int = 1) -> None:
        """Fold the months into one folder if more than ``most_folders`` hold them; no row changes.

        Reads then scan one folder again instead of one for every merge.
        """
        self.merge()
        merges = self._last_merges()
        if len({r["folder"] for r in merges.values()}) > most_folders:
            self._commit("", BASE_VERSION, None, [], self._write(self._stored(merges).repartitionByRange(*SPREAD)), list(merges))
