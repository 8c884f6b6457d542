"""Landed API responses: usability, rejection reasons, refetch resolution and
body decoding.

A landed response is one row ``(response_id, url, status, body, fetched_at)``.
A response is usable when it has a status in 200-399 and a body that parses
as a JSON object.  The same URL may be fetched several times; loads that want
one answer per URL keep the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
EMPTY_BODY = "empty_body"
MALFORMED = "malformed"


def is_json_object(body: Column) -> Column:
    """The whole text is one JSON object, in double quotes.

    Spark's parsers stop at the end of the first value, so the body is put in a list
    before an element of its own: what follows the object then breaks the list."""
    followed = F.get_json_object(F.concat(F.lit("["), body, F.lit(',"end of body"]')), "$[1]")
    malformed = F.from_json(body, "_corrupt_record string", {"allowSingleQuotes": "false"})["_corrupt_record"]
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & malformed.isNull() & (followed == "end of body"), F.lit(False))


def rejection_reason(status: Column | str = "status", body: Column | str = "body") -> Column:
    """Why a response cannot be used, or null when it can; first match wins."""
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    return (
        F.when(status.isNull(), F.lit(NO_RESPONSE))
        .when((status < 200) | (status > 399), F.lit(HTTP_ERROR))
        .when(body.isNull() | (body.rlike(r"^[ \t\r\n]*null[ \t\r\n]*\z")), F.lit(EMPTY_BODY))
        .when(~is_json_object(body), F.lit(MALFORMED))
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses that exist, succeeded and carry a JSON object."""
    return responses.where(rejection_reason().isNull())


def rejected_responses(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Responses a load cannot use, one row each, with the reason."""
    return rejected(responses.select("response_id", "url", "status", rejection_reason().alias("reason")), source)


def rejected(examined: DataFrame, source: str | None = None) -> DataFrame:
    """Those of ``examined`` responses that have a ``reason``."""
    out = examined.select("response_id", "url", "status", "reason").where(F.col("reason").isNotNull())
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "*")
    return out


def latest_per_url(responses: DataFrame) -> DataFrame:
    """Among usable responses, the latest fetch of each URL (then the larger id).

    The winner is chosen on narrow columns (the body is only tested for
    usability and then dropped before the shuffle); the full rows are then
    reduced by a semi join on ``response_id``, which adaptive execution
    broadcasts when the winner list is small and shuffles otherwise.  Winners
    are usable by construction, so bodies are not tested a second time.
    """
    usable = usable_responses(responses.select("response_id", "url", "status", "body", "fetched_at"))
    return responses.join(latest_ids(usable), "response_id", "left_semi")


def latest_ids(usable: DataFrame) -> DataFrame:
    """The ``response_id`` of each URL's latest fetch."""
    latest = usable.groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("w"))
    return latest.select(F.col("w.response_id").alias("response_id"))


def decode(responses: DataFrame, schema, column: str = "doc") -> DataFrame:
    """Parse ``body`` into a struct with a declared schema."""
    return responses.withColumn(column, F.from_json("body", schema))


def read_responses(spark, path: str, kind: str | None = None):
    """Landed responses of one table with the envelope schema; with ``kind``
    (``schedule``, ``roster``, ``feed``, ``stats``, ``person``, ``career``)
    the body is also decoded into ``doc`` with that declared schema."""
    from rinkframe import schemas

    df = spark.read.schema(schemas.RESPONSE).parquet(path)
    if kind is None:
        return df
    return decode(df, schemas.BODY_SCHEMAS[kind])


def url_param(name: str, url: Column | str = "url") -> Column:
    """A query parameter of the URL, null when absent or the URL is malformed."""
    url = F.col(url) if isinstance(url, str) else url
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name))


def select_by_url(
    responses: DataFrame,
    season_start: str,
    season_end: str,
    regular_only: bool = True,
    team_id: int | None = None,
) -> DataFrame:
    """Schedule pulls whose URL parameters match a season range, the
    regular-season flag and a team filter.  Only the first four digits of
    the season bounds and of the URL's season count; ``team_id=None`` means
    the pull must carry no team filter."""
    y0, y1 = int(str(season_start)[:4]), int(str(season_end)[:4])
    season_year = F.substring(url_param("season"), 1, 4).try_cast("int")
    cond = season_year.between(y0, y1)
    if regular_only:
        cond = cond & (url_param("gameType") == "R")
    if team_id is None:
        cond = cond & url_param("teamId").isNull()
    else:
        cond = cond & (url_param("teamId") == str(team_id))
    return responses.where(F.coalesce(cond, F.lit(False)))


# ---- the same rules stated in DuckDB SQL ------------------------------------

def rejection_reason_sql(status: str = "status", body: str = "body") -> str:
    return (
        f"CASE WHEN {status} IS NULL THEN 'no_response' "
        f"WHEN {status} < 200 OR {status} > 399 THEN 'http_error' "
        f"WHEN {body} IS NULL OR regexp_full_match({body}, '\\s*null\\s*') THEN 'empty_body' "
        f"WHEN NOT CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' ELSE false END THEN 'malformed' END"
    )


# Every unusable landed response of the five response tables, with the reason.
QUARANTINE_RESPONSES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS source, response_id, url, status, {rejection_reason_sql()} AS reason "
    f"FROM {t}) WHERE reason IS NOT NULL"
    for t in ("feed_docs", "schedule_docs", "roster_docs", "stat_docs", "people_docs")
)

# Schedule pulls of seasons 2020-2021, regular season, team 14.
SELECT_SCHEDULES_SQL = """
SELECT response_id, url, status, fetched_at FROM schedule_docs
WHERE TRY_CAST(substr(regexp_extract(url, '[?&]season=([^&#]*)', 1), 1, 4) AS INTEGER) BETWEEN 2020 AND 2021
  AND regexp_extract(url, '[?&]gameType=([^&#]*)', 1) = 'R'
  AND regexp_matches(url, '[?&]teamId=')
  AND regexp_extract(url, '[?&]teamId=([^&#]*)', 1) = '14'
"""


def usable_sql(table: str, where: str = "TRUE") -> str:
    """SQL for the usable responses of ``table`` that also satisfy ``where``."""
    return (
        f"SELECT * FROM {table} WHERE ({where}) AND status BETWEEN 200 AND 399 AND body IS NOT NULL "
        f"AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
    )


def latest_sql(table: str, where: str = "TRUE") -> str:
    """SQL for the latest usable fetch of each URL of ``table``."""
    return (
        f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY url "
        f"ORDER BY fetched_at DESC, response_id DESC) AS rn_ FROM ({usable_sql(table, where)})) WHERE rn_ = 1"
    )


def url_param_sql(name: str) -> str:
    """SQL for a URL query parameter, null when absent."""
    return (
        f"CASE WHEN regexp_matches(url, '[?&]{name}=') "
        f"THEN regexp_extract(url, '[?&]{name}=([^&#]*)', 1) END"
    )


def selected_sql(y0: int, y1: int, regular_only: bool = True) -> str:
    """SQL condition for pulls of seasons y0..y1 (first four digits of the
    season parameter), optionally regular season only, with no team filter."""
    cond = f"coalesce(TRY_CAST(substr({url_param_sql('season')}, 1, 4) AS INTEGER) BETWEEN {y0} AND {y1}, false)"
    if regular_only:
        cond += f" AND coalesce({url_param_sql('gameType')} = 'R', false)"
    return cond + f" AND {url_param_sql('teamId')} IS NULL"
