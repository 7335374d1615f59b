"""A document collection that keeps every version of itself.

A change writes its own documents only, each with the number of the version it arrived in;
a version shows, of every id, the latest document up to it. What belongs to a version
stands in a small file, which is put in place under its final name in one step that fails
where that name is taken. So readers see whole versions only, an earlier version stays
readable and can be restored without copying documents, and of two writers that start from
one version the second is refused. Storage grows with the documents delivered, however many
batches they come in.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pulsegrid.schemas import DOCUMENT_COLUMNS, DOCUMENT_TEXT_COLUMNS, DOCUMENTS
from pulsegrid.sources.documents import batch_validity, conform, require_unique_ids

ENTRIES = StructType([*DOCUMENTS.fields, StructField("version", LongType())])
CHANGES = "version bigint, inserted bigint, changed bigint, unchanged bigint"


class OutdatedWriter(RuntimeError):
    """The collection has moved on since the version that a change started from."""


class Change(NamedTuple):
    """What an upsert did, and the number of documents after it."""

    version: int
    inserted: int
    changed: int
    unchanged: int
    documents: int


class Part(NamedTuple):
    """A folder of documents and the versions in it that count."""

    folder: str
    first: int
    last: int


class State(NamedTuple):
    """The versions that one commit added, the last one's documents and where they are."""

    last: int
    documents: int
    parts: list[Part]


def _within(parts: list[Part]) -> Column:
    """Whether a stored document's version counts."""
    spans: list[list[int]] = []
    for _, first, last in parts:
        if spans and spans[-1][1] == first - 1:
            spans[-1][1] = last
        else:
            spans.append([first, last])
    return reduce(or_, (F.col("version").between(*s) for s in spans))


class VersionedCollection:
    """The collection at ``path``, a folder that all executors and writers share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _commits(self) -> list[int]:
        """The first version of every commit."""
        folder = self._fs.Path(f"{self.path}/versions")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name) for name in names if name.isdecimal())

    def _newest(self) -> State:
        commits = self._commits()
        return self._state(commits[-1]) if commits else State(-1, 0, [])

    def _state(self, commit: int) -> State:
        last, documents, parts = json.loads("".join(r["value"] for r in self.spark.read.text(f"{self.path}/versions/{commit:012d}").collect()))
        return State(last, documents, [Part(*p) for p in parts])

    def latest(self) -> int | None:
        """The number of the newest version; none when nothing was stored yet."""
        last = self._newest().last
        return None if last < 0 else last

    def _parts(self, version: int) -> list[Part]:
        """What belongs to a version."""
        commit = max((c for c in self._commits() if c <= version), default=None)
        state = None if commit is None else self._state(commit)
        if state is None or state.last < version:
            raise ValueError(f"{self.path} has no version {version}")
        return [Part(p.folder, p.first, min(p.last, version)) for p in state.parts if p.first <= version]

    def _commit(self, state: State, version: int) -> None:
        """Publish ``state``, whose first new version is ``version``."""
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        draft = self._fs.Path(f"{self.path}/versions/_draft-{uuid.uuid4().hex}")
        final = self._fs.Path(f"{self.path}/versions/{version:012d}")
        fs = draft.getFileSystem(conf)
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        # This kind of rename never replaces a file.
        options = self.spark.sparkContext._gateway.new_array(getattr(self._fs, "Options$Rename"), 1)
        options[0] = getattr(self._fs, "Options$Rename").NONE
        try:
            self._fs.FileContext.getFileContext(draft.toUri(), conf).rename(draft, final, options)
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise OutdatedWriter(f"version {version} of {self.path} was written by someone else") from error
            raise

    def _entries(self, parts: list[Part]) -> DataFrame:
        """All stored documents of some parts, outdated ones too, with their ``version``."""
        return self.spark.read.schema(ENTRIES).parquet(*[f"{self.path}/{p.folder}" for p in parts]).where(_within(parts))

    def scan(self, version: int | None = None) -> DataFrame:
        """All documents as of a version, by default the newest."""
        parts = self._newest().parts if version is None else self._parts(version)
        if not parts:
            return self.spark.createDataFrame([], DOCUMENTS)
        newest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("version")))
        return self._entries(parts).withColumn("place", newest).where("place = 1").select(*DOCUMENT_COLUMNS)

    def _start(self, based_on: int | None) -> State:
        newest = self._newest()
        if based_on is not None and based_on != newest.last:
            raise OutdatedWriter(f"{self.path} is at version {newest.last}, not {based_on}")
        return newest

    def _add(self, before: State, documents: DataFrame, last: int) -> tuple[DataFrame, int]:
        """Store documents with the ``version`` they arrive in as all versions after ``before`` up to ``last``.

        Returns what each of these versions that has documents changed, and the number of documents after them.
        """
        name, first = uuid.uuid4().hex, before.last + 1
        added = Part(f"data/{name}", first, last)
        documents.write.parquet(f"{self.path}/{added.folder}")
        # Vectors may be computed anew without the document having changed.
        content = F.struct(*DOCUMENT_TEXT_COLUMNS)
        new = self._entries([added]).select("id", "version", content.alias("content"))
        entries = new
        if before.parts:
            stored = self._entries(before.parts).join(new.select("id"), "id", "left_semi")
            entries = new.unionByName(stored.select("id", "version", content.alias("content")))
        by_version = Window.partitionBy("id").orderBy("version")
        steps = entries.select("version", F.lag("version").over(by_version).isNull().alias("added"),
                               F.lag("content").over(by_version).eqNullSafe(F.col("content")).alias("same"))
        changes = f"{self.path}/changes/{name}"
        (steps.where(F.col("version") >= first).groupBy("version")
         .agg(F.count_if("added").alias("inserted"), F.count_if(F.expr("not added and not same")).alias("changed"),
              F.count_if(F.expr("not added and same")).alias("unchanged")).write.parquet(changes))
        changed = self.spark.read.schema(CHANGES).parquet(changes)
        total = before.documents + (changed.agg(F.sum("inserted")).first()[0] or 0)
        self._commit(State(last, total, [*before.parts, added]), first)
        return changed, total

    def upsert(self, batch: DataFrame, based_on: int | None = None) -> Change:
        """Replace documents by id and add new ones, as the version after ``based_on`` (the newest by default).

        A batch that repeats an id raises
        :class:`~pulsegrid.sources.documents.InvalidBatch`, and one that starts from an
        outdated version :class:`OutdatedWriter`; neither changes the collection.
        """
        require_unique_ids(batch)
        before = self._start(based_on)
        version = before.last + 1
        changes, total = self._add(before, conform(batch).where("id is not null").withColumn("version", F.lit(version).cast("bigint")), version)
        return Change(*(changes.first() or (version, 0, 0, 0)), total)

    def upsert_all(self, batches: DataFrame, based_on: int | None = None) -> DataFrame:
        """Upsert many batches in ascending ``batch_id``, each as a version of its own, in one step.

        Batches that repeat an id are rejected. Returns ``batch_id, status, version, inserted,
        changed, unchanged, documents`` for every batch, the last being the number of
        documents after it.
        """
        before = self._start(based_on)
        in_order = Window.orderBy("batch_id")
        # One row per delivered batch.
        numbered = batch_validity(batches).select("batch_id", "valid", (before.last + F.count_if("valid").over(in_order)).alias("version"))
        last = numbered.agg(F.max("version")).first()[0]
        changes = self.spark.createDataFrame([], CHANGES)
        if last is not None and last > before.last:
            versions = numbered.where("valid").select("batch_id", "version")
            changes, _ = self._add(before, conform(batches.join(versions, "batch_id"), "version"), last)
        found = numbered.join(changes.withColumn("valid", F.lit(True)), ["version", "valid"], "left")
        counts = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("inserted", "changed", "unchanged")}
        return found.withColumns(counts).select(
            "batch_id", F.when(F.col("valid"), "applied").otherwise("rejected").alias("status"), "version", *counts,
            (before.documents + F.sum("inserted").over(in_order)).alias("documents"))

    def restore(self, version: int) -> int:
        """Make an earlier version the newest again; the versions between stay readable."""
        restored = self._newest().last + 1
        self._commit(State(restored, self.scan(version).count(), self._parts(version)), restored)
        return restored
