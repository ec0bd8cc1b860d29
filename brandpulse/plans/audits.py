"""Data-quality reports on landed data and on the saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import DAILY, MonitorConfig
from brandpulse.functions.counts import count_shape
from brandpulse.functions.stamps import seconds_between
from brandpulse.functions.text import strip_ws
from brandpulse.operators.sequence import with_previous
from brandpulse.operators.validate import earliest_landing, missing_fields, quarantine_rows
from brandpulse.plans.mentions import Landing
from brandpulse.plans.sql_fragments import BASE, CLEAN_CTE, with_ctes
from brandpulse.plans.sql_fragments import strip as strip_sql

TEXT_COLUMNS = ("post_id", "title", "href", "time_text", "views_text", "replies_text")


def count_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How raw view and reply counts are written, per shape, over the earliest landings."""
    rows = earliest_landing(Landing(spark, folder).tables.listing_rows)
    shapes = rows.select(
        F.inline(
            F.array(
                F.struct(F.lit("views").alias("field"), count_shape(strip_ws("views_text")).alias("shape")),
                F.struct(F.lit("replies").alias("field"), count_shape(strip_ws("replies_text")).alias("shape")),
            )
        )
    )
    return shapes.groupBy("field", "shape").agg(F.count(F.lit(1)).alias("n"))


def quarantine_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the earliest landings that validation drops or flags, with the reason."""
    return quarantine_rows(Landing(spark, folder).tables.listing_rows)


def run_health(spark: SparkSession, folder: str, config: MonitorConfig = DAILY) -> DataFrame:
    """Per-run landing report for parsed rows."""
    landing = Landing(spark, folder, config)
    raw = landing.tables.listing_rows
    window = F.col("page_no").between(config.first_page, config.last_page)
    landed = raw.groupBy("run_id").agg(
        F.count_distinct("page_no", "landed_at").alias("landings"),
        F.count_distinct(F.when(window, F.col("page_no"))).alias("pages"),
    )
    counted = missing_fields(earliest_landing(raw, config)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("missing").alias("dropped")
    )
    errors = landing.clean().groupBy("run_id").agg(F.count("parse_error").alias("parse_errors"))
    mentions = landing.daily_mentions().groupBy("run_id").agg(F.count(F.lit(1)).alias("mentions"))
    registered = landing.tables.crawl_runs.select("run_id", F.lit(True).alias("_reg"))
    zero = F.lit(0).cast("bigint")
    joined = (
        landed.join(counted, "run_id", "left")
        .join(errors, "run_id", "left")
        .join(mentions, "run_id", "left")
        .join(registered, "run_id", "left")
    )
    return joined.select(
        "run_id",
        "landings",
        "pages",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("dropped", zero).alias("dropped"),
        F.coalesce("parse_errors", zero).alias("parse_errors"),
        F.coalesce("mentions", zero).alias("mentions"),
        F.col("_reg").isNotNull().alias("registered"),
    )


def _arrivals(landing: Landing) -> DataFrame:
    rows = landing.tables.listing_rows.select("run_id", "landed_at")
    pages = landing.tables.listing_pages.select("run_id", "landed_at")
    return rows.unionByName(pages).groupBy("run_id").agg(F.min("landed_at").alias("arrived_at"))


def late_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose data arrived after the data of the next run of the same board."""
    landing = Landing(spark, folder)
    runs = landing.tables.crawl_runs.select("run_id", "board_url", "run_ts").join(_arrivals(landing), "run_id")
    # A board can hold most runs: pair each run with the one before it by a range-partitioned scan.
    paired = with_previous(runs, ["board_url"], ["run_ts", "run_id"], ["run_id", "run_ts", "arrived_at"])
    late = paired.where(F.col("prev_arrived_at") > F.col("arrived_at")).select(
        F.col("prev_run_id").alias("run_id"),
        "board_url",
        F.col("prev_run_ts").alias("run_ts"),
        F.col("prev_arrived_at").alias("arrived_at"),
        F.col("run_id").alias("next_run_id"),
        F.col("arrived_at").alias("next_arrived_at"),
    )
    lag = seconds_between("run_ts", "arrived_at")
    return late.select("run_id", "board_url", "arrived_at", "next_run_id", "next_arrived_at", lag.alias("lag_seconds"))


def run_registry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Landed runs missing from the run registry, and registered runs that landed nothing."""
    landing = Landing(spark, folder)
    in_rows = landing.tables.listing_rows.select("run_id").distinct().withColumn("_rows", F.lit(True))
    in_pages = landing.tables.listing_pages.select("run_id").distinct().withColumn("_pages", F.lit(True))
    landed = in_rows.join(in_pages, "run_id", "full")
    registry = landing.tables.crawl_runs.select("run_id").withColumn("_reg", F.lit(True))
    joined = landed.join(registry, "run_id", "full")
    kind = F.when(F.col("_reg").isNull(), F.lit("unregistered")).when(
        F.col("_rows").isNull() & F.col("_pages").isNull(), F.lit("no_data")
    )
    source = (
        F.when(F.col("_reg").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_rows").isNotNull() & F.col("_pages").isNotNull(), F.lit("both"))
        .when(F.col("_rows").isNotNull(), F.lit("rows"))
        .otherwise(F.lit("pages"))
    )
    return joined.select("run_id", kind.alias("kind"), source.alias("source")).where(F.col("kind").isNotNull())


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that landed more than once, and whether every landing holds the same rows."""
    rows = Landing(spark, folder).tables.listing_rows
    row_text = F.to_json(F.struct("row_pos", *TEXT_COLUMNS))
    # A landing is one page fetch: its rows are bounded by the page size.
    per_landing = rows.groupBy("run_id", "page_no", "landed_at").agg(
        F.array_sort(F.collect_set(row_text)).alias("_rows")
    )
    per_page = per_landing.groupBy("run_id", "page_no").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct(F.col("_rows")).alias("_variants"),
    )
    return per_page.where(F.col("landings") >= 2).select(
        "run_id", "page_no", "landings", "first_landed_at", (F.col("_variants") == 1).alias("identical")
    )


def seen_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the saved state file by kind: blank, padded, numeric, label, and repeats."""
    lines = Landing(spark, folder).tables.seen_lines_or_empty()
    stripped = lines.select(F.col("line"), strip_ws("line").alias("s"))
    kind = (
        F.when(F.col("s") == "", F.lit("blank"))
        .when(F.col("s") != F.col("line"), F.lit("padded"))
        .when(F.col("s").rlike("^[0-9]+$") & ~F.col("s").contains("\n"), F.lit("numeric"))
        .otherwise(F.lit("label"))
    )
    stats = stripped.agg(
        F.count(F.when(kind == "blank", 1)).alias("blank"),
        F.count(F.when(kind == "padded", 1)).alias("padded"),
        F.count(F.when(kind == "numeric", 1)).alias("numeric"),
        F.count(F.when(kind == "label", 1)).alias("label"),
        (F.count(F.when(F.col("s") != "", 1)) - F.count_distinct(F.when(F.col("s") != "", F.col("s")))).alias("repeat"),
    )
    kinds = ["blank", "padded", "numeric", "label", "repeat"]
    return stats.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("lines")) for k in kinds]))
    )


# -- reference SQL (DuckDB) of the reports above, used by the tests --------

_EARLIEST = """
WITH landed AS (
  SELECT *, min(landed_at) OVER (PARTITION BY run_id, page_no) AS first_landed
  FROM listing_rows WHERE page_no BETWEEN 1 AND 20
), one_landing AS (
  SELECT DISTINCT run_id, page_no, row_pos, post_id, title, href, time_text, views_text, replies_text, landed_at
  FROM landed WHERE landed_at = first_landed
)"""


def _shape(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN 'null' WHEN {expr} = '' THEN 'empty' "
        f"WHEN regexp_full_match({expr}, '[0-9]+') THEN 'digits' "
        f"WHEN regexp_full_match({expr}, '[0-9]{{1,3}}(,[0-9]{{3}})+') THEN 'grouped' "
        f"WHEN suffix({expr}, '만') THEN 'man' ELSE 'other' END"
    )


COUNT_FORMAT_AUDIT_SQL = _EARLIEST + f"""
, shapes AS (
  SELECT 'views' AS field, {_shape(strip_sql('views_text'))} AS shape FROM one_landing
  UNION ALL SELECT 'replies', {_shape(strip_sql('replies_text'))} FROM one_landing
)
SELECT field, shape, count(*) AS n FROM shapes GROUP BY 1, 2
"""

QUARANTINE_ROWS_SQL = with_ctes(CLEAN_CTE).rstrip() + """
, raw AS (
  SELECT run_id, page_no, row_pos,
    nullif(concat_ws(',', CASE WHEN post_id IS NULL THEN 'post_id' END, CASE WHEN title IS NULL THEN 'title' END,
      CASE WHEN time_text IS NULL THEN 'time_text' END, CASE WHEN views_text IS NULL THEN 'views_text' END), '') AS missing
  FROM one_landing
)
SELECT r.run_id, r.page_no, r.row_pos, coalesce('missing:' || r.missing, c.parse_error) AS reason
FROM raw r LEFT JOIN clean c ON c.run_id = r.run_id AND c.page_no = r.page_no AND c.row_pos = r.row_pos
WHERE r.missing IS NOT NULL OR c.parse_error IS NOT NULL
"""

RUN_HEALTH_SQL = BASE.rstrip() + """
, counted AS (
  SELECT run_id, count(*) AS rows,
    count(*) FILTER (WHERE post_id IS NULL OR title IS NULL OR time_text IS NULL OR views_text IS NULL) AS dropped
  FROM one_landing GROUP BY 1
)
SELECT r.run_id,
  (SELECT count(*) FROM (SELECT DISTINCT page_no, landed_at FROM listing_rows x WHERE x.run_id = r.run_id)) AS landings,
  (SELECT count(DISTINCT page_no) FROM listing_rows x WHERE x.run_id = r.run_id AND page_no BETWEEN 1 AND 20) AS pages,
  coalesce(c.rows, 0) AS rows, coalesce(c.dropped, 0) AS dropped,
  (SELECT count(*) FROM clean x WHERE x.run_id = r.run_id AND x.parse_error IS NOT NULL) AS parse_errors,
  (SELECT count(*) FROM daily x WHERE x.run_id = r.run_id) AS mentions,
  r.run_id IN (SELECT run_id FROM crawl_runs) AS registered
FROM (SELECT DISTINCT run_id FROM listing_rows) r LEFT JOIN counted c ON c.run_id = r.run_id
"""

LATE_RUNS_SQL = """
WITH arrivals AS (
  SELECT run_id, min(landed_at) AS arrived_at FROM (
    SELECT run_id, landed_at FROM listing_rows UNION ALL SELECT run_id, landed_at FROM listing_pages) GROUP BY 1
), runs AS (
  SELECT c.run_id, c.board_url, c.run_ts, a.arrived_at,
    lead(c.run_id) OVER w AS next_run_id, lead(a.arrived_at) OVER w AS next_arrived_at
  FROM crawl_runs c JOIN arrivals a ON a.run_id = c.run_id
  WINDOW w AS (PARTITION BY c.board_url ORDER BY c.run_ts, c.run_id)
)
SELECT run_id, board_url, arrived_at, next_run_id, next_arrived_at,
  CAST(floor((epoch_us(arrived_at) - epoch_us(run_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM runs WHERE arrived_at > next_arrived_at
"""

RUN_REGISTRY_GAPS_SQL = """
WITH r AS (SELECT DISTINCT run_id FROM listing_rows), p AS (SELECT DISTINCT run_id FROM listing_pages),
landed AS (SELECT run_id, bool_or(s = 'r') AS in_rows, bool_or(s = 'p') AS in_pages
  FROM (SELECT run_id, 'r' AS s FROM r UNION ALL SELECT run_id, 'p' FROM p) GROUP BY 1)
SELECT run_id, 'unregistered' AS kind,
  CASE WHEN in_rows AND in_pages THEN 'both' WHEN in_rows THEN 'rows' ELSE 'pages' END AS source
FROM landed WHERE run_id NOT IN (SELECT run_id FROM crawl_runs)
UNION ALL
SELECT run_id, 'no_data', NULL FROM crawl_runs WHERE run_id NOT IN (SELECT run_id FROM landed)
"""

DUPLICATE_LANDINGS_SQL = """
WITH landings AS (
  SELECT run_id, page_no, landed_at,
    list_sort(list(DISTINCT to_json({'row_pos': row_pos, 'post_id': post_id, 'title': title, 'href': href,
      'time_text': time_text, 'views_text': views_text, 'replies_text': replies_text}))) AS rows
  FROM listing_rows GROUP BY 1, 2, 3
)
SELECT run_id, page_no, count(*) AS landings, min(landed_at) AS first_landed_at,
  count(DISTINCT rows) = 1 AS identical
FROM landings GROUP BY 1, 2 HAVING count(*) >= 2
"""

SEEN_KEY_AUDIT_SQL = f"""
WITH s AS (SELECT line, {strip_sql('line')} AS s FROM seen_lines),
k AS (SELECT CASE WHEN s = '' THEN 'blank' WHEN s <> line THEN 'padded'
  WHEN regexp_full_match(s, '[0-9]+') THEN 'numeric' ELSE 'label' END AS kind FROM s),
kinds AS (SELECT * FROM (VALUES ('blank'), ('padded'), ('numeric'), ('label')) t(kind))
SELECT kinds.kind, (SELECT count(*) FROM k WHERE k.kind = kinds.kind) AS lines FROM kinds
UNION ALL
SELECT 'repeat', (SELECT count(*) FROM s WHERE s <> '') - (SELECT count(DISTINCT s) FROM s WHERE s <> '')
"""
