"""The serving store as a cell table: write, merge and read versioned cells.

A cell is (row_key, family, qualifier); it may hold several versions, each
with a text value.  Keys, families and qualifiers compare exactly.  Every
operator here is a bulk DataFrame job: merges combine the rows of a cell before
they shuffle; lookups prune the store with a semi join on the requested keys first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.config import CONTENT_QUALIFIERS, DEFAULT_CELL_VERSION, FEATURE_COLUMNS

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = CELL_KEY + ("value", "version")


def decimal_text(x: Column) -> Column:
    """A double as plain decimal text with at least one fraction digit and no exponent."""
    return F.call_function("format_number", x, F.lit("0.0" + "#" * 20))


def prediction_cells(scored: DataFrame, version: int = DEFAULT_CELL_VERSION,
                     family: str = "content", prediction: str = "prediction",
                     feature_columns=FEATURE_COLUMNS) -> DataFrame:
    """47 text cells per scored person: the features, is_off and predict (nulls as 0)."""
    named = [(c, F.col(c)) for c in feature_columns] + [
        ("is_off", F.col("is_off")), ("predict", F.col(prediction))]
    wide = scored.select(
        F.col("staff").alias("row_key"),
        *[decimal_text(F.coalesce(c.cast("double"), F.lit(0.0))).alias(q) for q, c in named])
    return (wide.unpivot("row_key", [q for q, _ in named], "qualifier", "value")
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value",
                    F.lit(version).cast("bigint").alias("version")))


def relation_cells(edges: DataFrame, target_table: str, version: int = DEFAULT_CELL_VERSION,
                   source: str = "row_key", target: str = "target") -> DataFrame:
    """Valueless cells linking a row to rows of another table (one per distinct edge)."""
    return (edges.where(F.col(source).isNotNull() & F.col(target).isNotNull())
            .select(F.col(source).alias("row_key"), F.col(target).cast("string").alias("qualifier"))
            .distinct()
            .select("row_key", F.lit(target_table).alias("family"), "qualifier",
                    F.lit(None).cast("string").alias("value"),
                    F.lit(version).cast("bigint").alias("version")))


PUT_ORDER = ("arrived_at", "put_id")


def _pick_versions(rows: DataFrame, rank: Column, max_versions: int | None,
                   rank_column: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per (cell, version) the row with the highest `rank` struct; per cell the newest versions.

    Rows combine before they are shuffled, so a cell with very many versions
    or repeats does not fill one task.  With `rank_column`, the version's
    position (1 = newest) is kept in it; `keep` names further fields of the
    rank to return.
    """
    fields = ("value", *keep)
    if max_versions == 1 and rank_column is None:
        newest = rows.groupBy(*CELL_KEY).agg(F.max(F.struct("version", rank.alias("rank"))).alias("_best"))
        return newest.select(*CELL_KEY, F.col("_best.rank.value").alias("value"), F.col("_best.version").alias("version"),
                             *[F.col(f"_best.rank.{k}").alias(k) for k in keep])
    per_version = rows.groupBy(*CELL_KEY, "version").agg(F.max(rank).alias("_best")) \
        .select(*CELL_KEY, "version", *[F.col(f"_best.{k}").alias(k) for k in fields])
    pos = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc()))
    ranked = per_version.withColumn("_pos", pos)
    if max_versions is not None:
        ranked = ranked.where(F.col("_pos") <= max_versions)
    out = [*CELL_COLUMNS, *keep] + ([F.col("_pos").alias(rank_column)] if rank_column else [])
    return ranked.select(*out)


def latest_versions(cells: DataFrame, n: int | None = 1, rank_column: str | None = None) -> DataFrame:
    """Up to n newest distinct versions per cell; ties at a version: greatest value, null lowest."""
    return _pick_versions(cells.select(*CELL_COLUMNS), F.struct("value"), n, rank_column)


def upsert_cells(store: DataFrame, updates: DataFrame, max_versions: int | None = 1,
                 rank_column: str | None = None, store_is_merged: bool = False,
                 keep_put_order: bool = False) -> DataFrame:
    """Merge a batch of cell writes into the store.

    At one cell and version an update beats a store row; among updates the
    latest `arrived_at`, then the largest `put_id` wins (both optional); among
    store rows the greatest value, null lowest.  Per cell the `max_versions`
    newest versions are kept (None keeps all).  Exact repeats count once, and
    applying the same batch twice gives the same store.

    `store_is_merged=True` declares that `store` is itself the output of a
    merge with the same cap (no repeats, no ties, already capped).  Then only
    the cells the batch touches are shuffled and re-ranked; every other cell
    passes through a semi/anti join on the batch's cell keys, which the
    planner can broadcast when the batch is small.

    `keep_put_order=True` returns `arrived_at` and `put_id` of the winning
    puts too.  A store with these columns still knows which of its rows came
    from puts, so a put that arrives in a later batch but was sent earlier loses.
    """
    def side(df: DataFrame, is_update: bool) -> DataFrame:
        arrived, put = (F.col(c) if c in df.columns else F.lit(None) for c in PUT_ORDER)
        return df.select(*CELL_COLUMNS, (F.lit(is_update) | put.isNotNull()).alias("_is_put"),
                         arrived.cast("timestamp_ntz").alias("arrived_at"), put.cast("bigint").alias("put_id"))

    keep = PUT_ORDER if keep_put_order else ()
    rank = F.struct("_is_put", *PUT_ORDER, "value")
    if not store_is_merged or rank_column is not None:
        return _pick_versions(side(store, False).unionByName(side(updates, True)), rank, max_versions, rank_column, keep)
    touched_keys = updates.select(*CELL_KEY).distinct()
    touched = store.join(touched_keys, list(CELL_KEY), "left_semi")
    untouched = side(store.join(touched_keys, list(CELL_KEY), "left_anti"), False).select(*CELL_COLUMNS, *keep)
    merged = _pick_versions(side(touched, False).unionByName(side(updates, True)), rank, max_versions, keep=keep)
    return untouched.unionByName(merged)


def _requested(cells: DataFrame, requests: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return cells.join(requests.select(*keys).distinct(), list(keys), "left_semi")


def lookup_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Newest version of every cell of each requested row key."""
    return latest_versions(_requested(cells, keys, ("row_key",)), 1)


def lookup_family(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest version of every cell of each requested (row_key, family)."""
    reqs = requests.where(F.col("family").isNotNull())
    return latest_versions(_requested(cells, reqs, ("row_key", "family")), 1)


def lookup_versions(cells: DataFrame, keys: DataFrame, n: int = 3) -> DataFrame:
    """Up to n newest versions of every cell of each requested row key."""
    return latest_versions(_requested(cells, keys, ("row_key",)), n)


def lookup_family_versions(cells: DataFrame, requests: DataFrame, n: int = 3) -> DataFrame:
    """Up to n newest versions of every cell of each requested (row_key, family)."""
    reqs = requests.where(F.col("family").isNotNull())
    return latest_versions(_requested(cells, reqs, ("row_key", "family")), n)


def answer_gets(store: DataFrame, gets: DataFrame) -> DataFrame:
    """Cells for each read request (get_id, row_key, family or null, versions or null).

    `store` must carry `_pos` (1 = newest version of its cell).  A request
    sees its row's cells in its family (any family when null) among the
    cell's n newest versions, n = versions (null means 1; below 1 nothing).
    """
    g = gets.select("get_id", F.col("row_key").alias("_key"), F.col("family").alias("_family"),
                    F.coalesce(F.col("versions"), F.lit(1)).alias("_n")).where(F.col("_n") >= 1)
    cond = ((F.col("row_key") == F.col("_key"))
            & (F.col("_family").isNull() | (F.col("family") == F.col("_family")))
            & (F.col("_pos") <= F.col("_n")))
    return store.join(g, cond).select("get_id", *CELL_COLUMNS)


def serve_gets(store: DataFrame, puts: DataFrame, gets: DataFrame) -> DataFrame:
    """Answers to `gets` once `puts` are applied; only the requested rows are merged."""
    merged = upsert_cells(_requested(store, gets, ("row_key",)), _requested(puts, gets, ("row_key",)),
                          max_versions=None, rank_column="_pos")
    return answer_gets(merged, gets)


NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def numeric(value: Column) -> Column:
    """A cell's text as a number; null for text that is none."""
    return F.when(value.rlike(NUMBER_TEXT), value.try_cast("double"))


def cells_to_profile(cells: DataFrame, family: str = "content",
                     qualifiers=CONTENT_QUALIFIERS) -> DataFrame:
    """Newest content cells back into one wide row per row key, values as doubles.

    A missing cell, a null value or text that is not a number gives null;
    other qualifiers are ignored.
    """
    latest = latest_versions(cells.where(F.col("family") == family), 1)
    cols = [F.max(F.when(F.col("qualifier") == q, numeric(F.col("value")))).alias(q) for q in qualifiers]
    return latest.groupBy("row_key").agg(*cols)


def serving_staleness(cells: DataFrame, family: str = "content",
                      qualifiers=CONTENT_QUALIFIERS) -> DataFrame:
    """Newest content version per row key and how many standard cells are missing at it.

    Two aggregations and no window: standard qualifiers are counted per
    (row key, version) with partial aggregation, then each row key keeps
    the count of its newest version.
    """
    content = cells.where(F.col("family") == family)
    standard = F.when(F.col("qualifier").isin(*qualifiers), F.col("qualifier"))
    per_version = content.groupBy("row_key", "version").agg(
        F.count_distinct(standard).alias("cells"))
    newest = F.max_by(F.struct("version", "cells"), "version")
    return (per_version.groupBy("row_key").agg(newest.alias("_n"))
            .select("row_key", F.col("_n.version").alias("latest_version"),
                    F.col("_n.cells").alias("cells_at_latest"),
                    (F.lit(len(qualifiers)) - F.col("_n.cells")).alias("missing")))


# Expected-result SQL (DuckDB) over served_cells, cell_puts, cell_gets.

def _latest_sql(source: str, n: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT row_key, family, qualifier, value, version FROM ({source})),
v AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM c
      GROUP BY row_key, family, qualifier, version),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY version DESC) AS pos FROM v)
SELECT row_key, family, qualifier, value, version FROM r WHERE pos <= {n}
"""


LOOKUP_ROWS_SQL = _latest_sql(
    "SELECT * FROM served_cells WHERE row_key IN (SELECT row_key FROM cell_gets)", "1")
LOOKUP_VERSIONS_SQL = _latest_sql(
    "SELECT * FROM served_cells WHERE row_key IN (SELECT row_key FROM cell_gets)", "3")
_FAMILY_REQUESTS = """
SELECT s.* FROM served_cells s WHERE EXISTS (
  SELECT 1 FROM cell_gets g WHERE g.family IS NOT NULL AND g.row_key = s.row_key
                              AND g.family = s.family)"""
LOOKUP_FAMILY_SQL = _latest_sql(_FAMILY_REQUESTS, "1")
LOOKUP_FAMILY_VERSIONS_SQL = _latest_sql(_FAMILY_REQUESTS, "3")


def _upsert_sql(updates: str, cap: str | None) -> str:
    keep = f"WHERE pos <= {cap}" if cap else ""
    return f"""
WITH u AS (
  SELECT row_key, family, qualifier, value, version, 1 AS src, arrived_at, put_id FROM ({updates})
  UNION ALL
  SELECT row_key, family, qualifier, value, version, 0 AS src,
         CAST(NULL AS TIMESTAMP) AS arrived_at, CAST(NULL AS BIGINT) AS put_id FROM served_cells),
w AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version
          ORDER BY src DESC, arrived_at DESC NULLS LAST, put_id DESC NULLS LAST,
                   value DESC NULLS LAST) AS k FROM u),
r AS (SELECT row_key, family, qualifier, value, version,
             row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS pos
      FROM w WHERE k = 1)
SELECT row_key, family, qualifier, value, version, pos FROM r {keep}
"""


UPSERT_CELLS_SQL = ("SELECT row_key, family, qualifier, value, version FROM ("
                    + _upsert_sql("SELECT * FROM cell_puts", "1") + ")")

SERVE_CELL_GETS_SQL = f"""
WITH s AS ({_upsert_sql("SELECT * FROM cell_puts", None)})
SELECT g.get_id, s.row_key, s.family, s.qualifier, s.value, s.version
FROM cell_gets g JOIN s ON s.row_key = g.row_key
 AND (g.family IS NULL OR g.family = s.family)
 AND s.pos <= coalesce(g.versions, 1)
"""

LINK_ASSIGNED_ISSUES_SQL = ("SELECT row_key, family, qualifier, value, version FROM (" + _upsert_sql(
    "SELECT assignee AS row_key, 'issues' AS family, CAST(id AS VARCHAR) AS qualifier, "
    "CAST(NULL AS VARCHAR) AS value, CAST(1431424800000 AS BIGINT) AS version, "
    "CAST(NULL AS TIMESTAMP) AS arrived_at, CAST(NULL AS BIGINT) AS put_id "
    "FROM issues WHERE assignee IS NOT NULL", "1") + ")")

RELATION_CELLS_SQL = """
SELECT DISTINCT author AS row_key, 'issues' AS family, CAST(issueid AS VARCHAR) AS qualifier,
       CAST(NULL AS VARCHAR) AS value, CAST(1431424800000 AS BIGINT) AS version
FROM worklogs WHERE author IS NOT NULL
"""

CELLS_TO_PROFILE_SQL = ("SELECT row_key, " + ", ".join(
    f"max(CASE WHEN qualifier = '{q}' THEN try_cast(value AS DOUBLE) END) AS {q}"
    for q in CONTENT_QUALIFIERS) + " FROM (" + _latest_sql(
        "SELECT * FROM served_cells WHERE family = 'content'", "1") + ") GROUP BY row_key")

SERVING_STALENESS_SQL = f"""
WITH c AS (SELECT DISTINCT row_key, qualifier, version FROM served_cells WHERE family = 'content'),
l AS (SELECT row_key, max(version) AS latest_version FROM c GROUP BY row_key)
SELECT l.row_key, l.latest_version,
       count(DISTINCT CASE WHEN c.version = l.latest_version
                            AND c.qualifier IN ({", ".join(f"'{q}'" for q in CONTENT_QUALIFIERS)})
                           THEN c.qualifier END) AS cells_at_latest,
       {len(CONTENT_QUALIFIERS)} - count(DISTINCT CASE WHEN c.version = l.latest_version
                            AND c.qualifier IN ({", ".join(f"'{q}'" for q in CONTENT_QUALIFIERS)})
                           THEN c.qualifier END) AS missing
FROM l JOIN c ON c.row_key = l.row_key GROUP BY l.row_key, l.latest_version
"""
