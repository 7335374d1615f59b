"""Jobs that maintain the stored collection and window history.

Each job works on a copy of the given tables in a fresh folder below the
shared folder (``spark.checkpoint.dir``), applies its change through the
store and returns the stored result as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans import inputs
from pulsegrid.plans.windows import dense
from pulsegrid.schemas import DOCUMENT_COLUMNS, DOCUMENTS
from pulsegrid.session import ensure_utc, new_run_dir
from pulsegrid.sources import documents as Docs
from pulsegrid.sources.history import HistoryStore
from pulsegrid.sources.storage import read_or_empty
from pulsegrid.sources.tables import read_table, table_path
from pulsegrid.sources.versions import VersionedCollection


def document_store_copy(spark: SparkSession, tables_dir: str) -> Docs.DocumentStore:
    store = Docs.DocumentStore(spark, new_run_dir(spark, "collection"))
    store.write_all(inputs.documents(spark, tables_dir))
    return store


def document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored collection with its declared schema; no rows when there is none yet."""
    stored = read_or_empty(ensure_utc(spark), table_path(tables_dir, "metric_documents"), DOCUMENTS)
    return Docs.conform(stored).select(*DOCUMENT_COLUMNS)


def duplicate_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upsert batch: rows, distinct ids and validity."""
    return Docs.batch_validity(inputs.doc_batches(spark, tables_dir)).select(
        "batch_id", "rows", "distinct_ids", "valid")


def document_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after deleting every id named by any upsert batch."""
    store = document_store_copy(spark, tables_dir)
    store.delete(inputs.doc_batches(spark, tables_dir).select("id"))
    return store.scan()


def document_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after applying the valid batches in batch order.

    Invalid batches (repeated id) are skipped whole. Applying the valid
    batches one after another leaves, per id, the row of the highest batch, so
    they are merged into one upsert that rewrites only the touched dates.
    """
    store = document_store_copy(spark, tables_dir)
    store.upsert(Docs.latest_valid(inputs.doc_batches(spark, tables_dir)), "merged valid batches")
    return store.scan()


def collection_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch changed, applied in order to a collection that keeps its versions.

    One row per batch: its ``status``, the collection's ``version`` after it, its documents
    that were new, changed or unchanged, and the number of documents in that version.
    """
    store = VersionedCollection(spark, new_run_dir(spark, "versions"))
    store.upsert(inputs.documents(spark, tables_dir))
    return store.upsert_all(inputs.doc_batches(spark, tables_dir))


def replace_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after replacing every date that receives new documents."""
    store = document_store_copy(spark, tables_dir)
    store.replace_dates(Docs.latest_valid(inputs.doc_batches(spark, tables_dir)))
    return store.scan()


def history_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window history after storing the current samples' dense windows by date."""
    store = HistoryStore(spark, new_run_dir(spark, "history"))
    store.write(read_table(spark, tables_dir, "window_history"))
    store.write(dense(spark, tables_dir))
    return store.scan()


# DuckDB statements of the collection changes, independent checks of the jobs above.
DUPLICATE_ID_CHECK_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS valid
FROM doc_batches GROUP BY batch_id
"""

_LATEST_VALID_SQL = """
WITH valid AS (SELECT batch_id FROM doc_batches GROUP BY batch_id HAVING count(*) = count(DISTINCT id)),
latest AS (
  SELECT * EXCLUDE (batch_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn
    FROM doc_batches WHERE batch_id IN (SELECT batch_id FROM valid)) WHERE rn = 1)
"""

DOCUMENT_UPSERT_SQL = _LATEST_VALID_SQL + """
SELECT * FROM metric_documents WHERE id NOT IN (SELECT id FROM latest)
UNION ALL BY NAME SELECT * FROM latest
"""

REPLACE_DATES_SQL = _LATEST_VALID_SQL + """
SELECT * FROM metric_documents WHERE date NOT IN (SELECT date FROM latest)
UNION ALL BY NAME SELECT * FROM latest
"""

DOCUMENT_DELETE_SQL = """
SELECT * FROM metric_documents WHERE id NOT IN (SELECT id FROM doc_batches)
"""

DOCUMENT_SCAN_SQL = "SELECT * FROM metric_documents"

_CONTENT_SQL = "(" + ", ".join(c for c in DOCUMENT_COLUMNS if c not in ("id", "embedding")) + ")"

COLLECTION_VERSIONS_SQL = f"""
WITH batches AS (SELECT batch_id, count(*) = count(DISTINCT id) AS valid FROM doc_batches GROUP BY ALL),
entries AS (SELECT -1::BIGINT AS batch_id, id, {_CONTENT_SQL} AS content FROM metric_documents WHERE id IS NOT NULL
            UNION ALL SELECT batch_id, id, {_CONTENT_SQL} FROM doc_batches SEMI JOIN (FROM batches WHERE valid) USING (batch_id)),
steps AS (SELECT batch_id, row_number() OVER w = 1 AS added, content IS NOT DISTINCT FROM lag(content) OVER w AS same
          FROM entries WINDOW w AS (PARTITION BY id ORDER BY batch_id)),
counted AS (SELECT batch_id, count(*) FILTER (WHERE added) AS inserted, count(*) FILTER (WHERE NOT added AND NOT same) AS changed,
                   count(*) FILTER (WHERE NOT added AND same) AS unchanged FROM steps WHERE batch_id >= 0 GROUP BY ALL)
SELECT batch_id, if(valid, 'applied', 'rejected') AS status, count(*) FILTER (WHERE valid) OVER w AS version,
       coalesce(inserted, 0) AS inserted, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged,
       (SELECT count(*) FROM metric_documents WHERE id IS NOT NULL) + coalesce(sum(inserted) OVER w, 0) AS documents
FROM batches LEFT JOIN counted USING (batch_id) WINDOW w AS (ORDER BY batch_id)
"""
