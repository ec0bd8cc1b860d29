"""Settings shared by the monitoring jobs.

Values that fix the report layout (CSV headers, digest wording) are stated
here once, in natural order, so that every job renders them the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

# Header line of the exported CSV, in column order: brand, post number,
# title, link, post time, views, replies, sentiment.
CSV_HEADERS = ("브랜드", "글번호", "제목", "링크", "작성시간", "조회수", "댓글수", "감성")

# Columns of a mention record that the CSV holds, in the same order.
EXPORT_COLUMNS = ("brand", "post_id", "title", "link", "time_text", "views", "replies", "sentiment")

# Table header of one brand section of the digest: post number, title,
# replies, views, sentiment, post time, link (replies come before views).
DIGEST_TABLE_HEADER = (
    "<table><tr><th>글번호</th><th>제목</th><th>댓글수</th><th>조회수</th>"
    "<th>감성</th><th>작성시간</th><th>링크</th></tr>"
)

# Text of the link cell of every digest row ("go to post").
DIGEST_LINK_TEXT = "바로가기"

# Digest body of a run that reported nothing ("no posts were crawled this time").
EMPTY_DIGEST_NOTICE = "<p>이번에 크롤링된 게시글이 없습니다.</p>"

# Subject prefix of the incremental report ("[crawl report] brand mention posts update – ").
DIGEST_SUBJECT_PREFIX = "[크롤링 리포트] 브랜드 언급 게시글 업데이트 – "

# Suffix of the stamp line at the top of a digest body ("as of ... KST").
DIGEST_STAMP_SUFFIX = " KST 기준</p>"

# Sentiment labels: positive, negative, neutral.
POSITIVE = "긍정"
NEGATIVE = "부정"
NEUTRAL = "중립"

# Names of the lexicons in the lexicons table.
BRAND_DAILY = "brand_daily"
BRAND_SNAPSHOT = "brand_snapshot"
SENTIMENT = "sentiment"
CATALOG = "catalog"


@dataclass(frozen=True)
class MonitorConfig:
    """Immutable settings of one monitoring job.

    origin: prefix joined to every relative post link.
    first_page, last_page: listing page window that counts.
    zone_hours: fixed offset of the board's clock from UTC, for report stamps.
    title_width: code points of a title kept in the digest before '...'.
    brand_lexicon: name of the brand lexicon in the lexicons table.
    strict: stop the job at a bad count or a missing link instead of noting it.
    digest_header: HTML at the top of a digest, in place of the stamp line.
    """

    origin: str = "https://forum.example"
    first_page: int = 1
    last_page: int = 20
    zone_hours: int = 9
    title_width: int = 50
    brand_lexicon: str = BRAND_DAILY
    sentiment_lexicon: str = SENTIMENT
    strict: bool = False
    digest_header: str | None = None


DAILY = MonitorConfig()
SNAPSHOT = MonitorConfig(brand_lexicon=BRAND_SNAPSHOT)
