"""Mention pipelines over landed listing rows: validation, tagging, first-run rule.

Each function returns a lazy DataFrame; jobs in ``brandpulse.plans.jobs``
add the exports, digests and state writes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import BRAND_DAILY, BRAND_SNAPSHOT, DAILY, MonitorConfig
from brandpulse.operators.dedupe import first_arrival_mentions, first_run_mentions
from brandpulse.operators.tagging import MENTION_COLUMNS, Lexicons, to_mentions
from brandpulse.operators.validate import clean_posts
from brandpulse.plans.sql_fragments import (
    BASE,
    CLEAN_CTE,
    LEX_CTE,
    MENTION_SELECT,
    SEEN_CTE,
    first_label,
    mentions_cte,
    sentiment_label,
    with_ctes,
)
from brandpulse.sources.seen import read_seen_file, read_seen_keys
from brandpulse.session import work_root
from brandpulse.sources.tables import Tables


class Landing:
    """Landed tables of one folder plus the lexicons of one job configuration.

    `runs` limits the landing to these run ids. `state` is the path of a saved
    state that an earlier job wrote; without it the folder's own one counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: MonitorConfig = DAILY, listing_rows: DataFrame | None = None,
        runs: Iterable[int] | None = None, state: str | None = None,
    ):
        self.runs = None if runs is None else list(runs)
        self.state = state
        self.spark = spark
        self.folder = folder
        self.config = config
        self.tables = Tables(spark, folder)
        self.listing_rows = listing_rows
        self._lexicons: dict[str, Lexicons] = {}

    def lexicons(self, brand: str | None = None) -> Lexicons:
        name = brand or self.config.brand_lexicon
        if name not in self._lexicons:
            self._lexicons[name] = Lexicons(self.tables.lexicons, name, self.config.sentiment_lexicon)
        return self._lexicons[name]

    def rows(self) -> DataFrame:
        """Landed listing rows: the folder's table, or the rows given to the landing."""
        return self.of_runs(self.tables.listing_rows if self.listing_rows is None else self.listing_rows)

    def of_runs(self, table: DataFrame) -> DataFrame:
        return table if self.runs is None else table.where(F.col("run_id").isin(self.runs))

    def crawl_runs(self) -> DataFrame:
        """The registered runs that this landing covers."""
        return self.of_runs(self.tables.crawl_runs)

    def clean(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return clean_posts(self.rows(), self.config, keep, self.config.strict)

    def checkpointed(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and cut its lineage."""
        work_root(self.spark)
        return df.checkpoint(eager=True)

    def seen(self) -> DataFrame:
        if self.state is not None:
            return read_seen_file(self.spark, self.state)
        return read_seen_keys(self.tables.seen_lines_or_empty())

    def mentions(self, brand: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        """Every tagged row of every run (the snapshot rules) with the given brand lexicon."""
        return to_mentions(self.clean(keep), self.lexicons(brand), keep)

    def daily_mentions(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return self.mentions(BRAND_DAILY, keep)

    def reported(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Mentions the daily job reports, runs taken in run_id order, against the saved state."""
        return first_run_mentions(self.checkpointed(self.daily_mentions(keep)), self.seen())

    def reported_by_arrival(self) -> DataFrame:
        mentions = self.checkpointed(self.daily_mentions(keep=("landed_at",)))
        return first_arrival_mentions(mentions, self.seen()).select(*MENTION_COLUMNS)


def snapshot_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed post in every run whose title names a brand of the snapshot lexicon."""
    return Landing(spark, folder).mentions(BRAND_SNAPSHOT)


def daily_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot rules with the daily brand lexicon: every tagged row of every run."""
    return Landing(spark, folder).daily_mentions()


def history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """All mentions of each post in the first run that tagged it, with no saved state."""
    landing = Landing(spark, folder)
    return first_run_mentions(landing.checkpointed(landing.daily_mentions()))


def clean_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, typed listing rows."""
    return Landing(spark, folder).clean()


def exclude_seen_query(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows whose id the saved state does not hold."""
    landing = Landing(spark, folder)
    from brandpulse.operators.dedupe import exclude_seen

    return exclude_seen(landing.clean(), landing.seen())


def read_seen_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids of the saved state."""
    return Landing(spark, folder).seen()


def tag_brand_query(spark: SparkSession, folder: str) -> DataFrame:
    """The daily brand of every validated row, NULL when untagged."""
    landing = Landing(spark, folder)
    from brandpulse.operators.tagging import tag_brand

    tagged = tag_brand(landing.clean(), landing.lexicons().brand)
    return tagged.select("run_id", "page_no", "row_pos", "title", "brand")


def label_sentiment_query(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment label of every validated title, tagged or not."""
    landing = Landing(spark, folder)
    from brandpulse.operators.tagging import label_sentiment

    labelled = label_sentiment(landing.clean(), landing.lexicons().sentiment)
    return labelled.select("run_id", "page_no", "row_pos", "sentiment")


def tag_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    """The first matching product line of the catalog lexicon for every validated title."""
    landing = Landing(spark, folder)
    from brandpulse.config import CATALOG
    from brandpulse.operators.tagging import tag_catalog

    catalog = landing.tables.lexicons.where(F.col("lexicon") == CATALOG)
    tagged = tag_catalog(landing.clean(), catalog)
    return tagged.select("run_id", "page_no", "row_pos", "product", "product_priority")


def tag_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The daily brand of each free-text document (text not stripped)."""
    landing = Landing(spark, folder)
    from brandpulse.operators.lexicon import tag_label

    docs = landing.tables.documents
    brand = landing.lexicons().brand
    return docs.select("doc_id", tag_label(spark, F.col("text"), brand).alias("brand"))


# Reference SQL (DuckDB) of the queries above, used by the tests.

CLEAN_POSTS_SQL = with_ctes(CLEAN_CTE) + (
    "SELECT run_id, page_no, row_pos, post_id, title, link, time_text, views, replies, parse_error FROM clean"
)

SNAPSHOT_MENTIONS_SQL = with_ctes(CLEAN_CTE, LEX_CTE, mentions_cte("snap", "brand_snapshot")) + (
    f"SELECT {MENTION_SELECT} FROM snap"
)

INCREMENTAL_MENTIONS_SQL = BASE + f"SELECT {MENTION_SELECT} FROM reported"

HISTORY_REPLAY_SQL = with_ctes(CLEAN_CTE, LEX_CTE, mentions_cte("daily", "brand_daily")) + (
    f"SELECT {MENTION_SELECT} FROM daily d WHERE d.post_id = '' OR d.run_id = "
    "(SELECT min(run_id) FROM daily x WHERE x.post_id = d.post_id)"
)

READ_SEEN_KEYS_SQL = with_ctes(SEEN_CTE) + "SELECT post_id FROM seen"

EXCLUDE_SEEN_SQL = with_ctes(CLEAN_CTE, SEEN_CTE) + (
    "SELECT run_id, page_no, row_pos, post_id, title, link, time_text, views, replies, parse_error "
    "FROM clean WHERE post_id NOT IN (SELECT post_id FROM seen)"
)

TAG_BRAND_SQL = with_ctes(CLEAN_CTE, LEX_CTE) + (
    f"SELECT run_id, page_no, row_pos, title, {first_label('brand_daily', 'title')} AS brand FROM clean"
)

LABEL_SENTIMENT_SQL = with_ctes(CLEAN_CTE, LEX_CTE) + (
    f"SELECT run_id, page_no, row_pos, {sentiment_label('title')} AS sentiment FROM clean"
)

TAG_CATALOG_SQL = with_ctes(CLEAN_CTE, LEX_CTE) + (
    "SELECT c.run_id, c.page_no, c.row_pos, m.label AS product, m.priority AS product_priority FROM clean c "
    "LEFT JOIN LATERAL (SELECT l.label, l.priority FROM lex l WHERE l.lexicon = 'catalog' AND l.term <> '' "
    "AND contains(c.title, l.term) ORDER BY l.priority LIMIT 1) m ON true"
)

TAG_DOCUMENTS_SQL = with_ctes(LEX_CTE) + (
    f"SELECT doc_id, {first_label('brand_daily', 'text')} AS brand FROM documents"
)
