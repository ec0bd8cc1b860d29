"""Reference SQL (DuckDB dialect) for the monitoring rules, used to test the Spark plans.

Queries read the landed tables as views named after them. Common steps are
written once here as CTE fragments; each query module states the full SQL of
what it computes as a constant built from them.
"""

from __future__ import annotations

# White space stripped at both ends: the Unicode White_Space characters plus
# U+001C-U+001F, as code points.
_WS_CODEPOINTS = (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
    8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
    8232, 8233, 8239, 8287, 12288,
)
WS = "(" + " || ".join(f"chr({c})" for c in _WS_CODEPOINTS) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def digits(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


# Earliest landing of each page inside the window, copies once, required
# fields present, typed values and the parse-error note.
CLEAN_CTE = f"""
landed AS (
  SELECT *, min(landed_at) OVER (PARTITION BY run_id, page_no) AS first_landed
  FROM listing_rows WHERE page_no BETWEEN 1 AND 20
),
one_landing AS (
  SELECT DISTINCT run_id, page_no, row_pos, post_id, title, href, time_text, views_text, replies_text, landed_at
  FROM landed WHERE landed_at = first_landed
),
typed AS (
  SELECT run_id, page_no, row_pos,
    {strip('post_id')} AS post_id,
    {strip('title')} AS title,
    CASE WHEN href IS NOT NULL THEN 'https://forum.example' || href END AS link,
    {strip('time_text')} AS time_text,
    {digits("replace(" + strip('views_text') + ", ',', '')")} AS views,
    CASE WHEN replies_text IS NULL THEN 0 ELSE {digits(strip('replies_text'))} END AS replies,
    landed_at
  FROM one_landing
  WHERE post_id IS NOT NULL AND title IS NOT NULL AND time_text IS NOT NULL AND views_text IS NOT NULL
),
clean AS (
  SELECT run_id, page_no, row_pos, post_id, title, link, time_text, views, replies,
    nullif(concat_ws(',',
      CASE WHEN views IS NULL THEN 'views' END,
      CASE WHEN replies IS NULL THEN 'replies' END,
      CASE WHEN link IS NULL THEN 'link' END), '') AS parse_error,
    landed_at
  FROM typed
)"""

LEX_CTE = """
lex AS (
  SELECT lexicon, priority, label, unnest(terms) AS term FROM lexicons
),
lex_default AS (
  SELECT lexicon, arg_min(label, priority) AS label FROM lexicons
  WHERE len(list_filter(terms, lambda x: x <> '')) = 0 GROUP BY lexicon
)"""


def first_label(lexicon: str, text: str) -> str:
    return (
        f"(SELECT l.label FROM lex l WHERE l.lexicon = '{lexicon}' AND l.term <> '' "
        f"AND contains({text}, l.term) ORDER BY l.priority LIMIT 1)"
    )


def sentiment_label(text: str) -> str:
    return (
        f"coalesce({first_label('sentiment', text)}, "
        "(SELECT label FROM lex_default WHERE lexicon = 'sentiment'))"
    )


def mentions_cte(name: str, lexicon: str) -> str:
    return f"""
{name}_tagged AS (
  SELECT c.*, {first_label(lexicon, 'c.title')} AS brand FROM clean c
),
{name} AS (
  SELECT brand, post_id, title, link, time_text, views, replies,
    {sentiment_label('title')} AS sentiment,
    run_id, page_no, row_pos, parse_error, landed_at
  FROM {name}_tagged WHERE brand IS NOT NULL
)"""


SEEN_CTE = f"""
seen AS (
  SELECT DISTINCT {strip('line')} AS post_id FROM seen_lines WHERE {strip('line')} <> ''
)"""

# Mentions of the daily job: first tagged run of each id, against the state.
REPORTED_CTE = """
firsts AS (
  SELECT post_id, min(run_id) AS first_run FROM daily WHERE post_id <> '' GROUP BY post_id
),
reported AS (
  SELECT d.* FROM daily d
  WHERE d.post_id = ''
     OR (d.post_id NOT IN (SELECT post_id FROM seen)
         AND d.run_id = (SELECT f.first_run FROM firsts f WHERE f.post_id = d.post_id))
)"""

MENTION_SELECT = (
    "brand, post_id, title, link, time_text, views, replies, sentiment, run_id, page_no, row_pos, parse_error"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


BASE = with_ctes(CLEAN_CTE, LEX_CTE, mentions_cte("daily", "brand_daily"), SEEN_CTE, REPORTED_CTE)
