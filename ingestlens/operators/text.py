"""Text jobs: search documents and demand, word counts, log levels and log events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.times import ntz, parse_wall_clock

LEVELS = ["INFO", "WARN", "ERROR", "DEBUG"]


def keyword_documents(words: DataFrame, as_of: datetime, key: str = "categoryname",
                      word: str = "targetword") -> DataFrame:
    """One document per brand: ``(id, target_words, indexed_at)``.

    ``target_words`` lists the brand's distinct non-NULL words in binary
    (code point) order, joined with ``,``; empty words stay as empty items and
    a brand with only NULL words gets ``''``.  Brands with a NULL name are
    skipped.  Pairs are deduplicated by a shuffle on (brand, word) before the
    per-brand list is built, so repeats of a popular word cost nothing extra.
    """
    pairs = words.where(F.col(key).isNotNull()).groupBy(key, word).agg(F.lit(1).alias("_one"))
    docs = pairs.groupBy(key).agg(F.array_sort(F.collect_list(word)).alias("_w"))
    return docs.select(F.col(key).alias("id"), F.concat_ws(",", "_w").alias("target_words"),
                       ntz(as_of).alias("indexed_at"))


def word_count(lines: DataFrame, text_col: str = "value", drop_blank_lines: bool = True) -> DataFrame:
    """Occurrences of each token when lines are split on single spaces.

    Lines made only of spaces are dropped (unless ``drop_blank_lines`` is
    False), trailing spaces are removed, and the rest is split on every single
    space: leading and doubled spaces give empty tokens and an empty line gives
    one empty token.  Tabs are not separators; tokens compare exactly.
    """
    text = F.col(text_col)
    kept = lines.where(~text.rlike("^ +$")) if drop_blank_lines else lines
    tokens = kept.select(F.explode(F.split(F.rtrim(text), " ", -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def log_levels(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Lines per day and level of a scheduler log.

    A line counts when its first 19 characters are a valid
    ``yyyy-MM-dd HH:mm:ss`` time followed by one space and a level token (up to
    the next space or the end) that is exactly one of :data:`LEVELS`.
    """
    v = F.col(text_col)
    stamp = parse_wall_clock(F.substring(v, 1, 19))
    level = F.substring_index(F.substring(v, 21, 1 << 30), " ", 1)
    parsed = lines.select(stamp.alias("ts"), level.alias("level"),
                          (F.substring(v, 20, 1) == " ").alias("sep"))
    good = parsed.where(F.col("ts").isNotNull() & F.col("sep") & F.col("level").isin(*LEVELS))
    return good.groupBy(F.to_date("ts").alias("dt"), "level").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


# One log line: date, time, level, "task", id, action, row count, "rows from" and source; more tokens may follow.
EVENT_LINE = (r"(?is)^[ \t]*(\d{4}-\d\d-\d\d)[ \t]+(\d\d:\d\d:\d\d)[ \t]+(INFO|WARN|ERROR|DEBUG)[ \t]+task[ \t]+(\d+)"
              r"[ \t]+([A-Z]+)[ \t]+(\d+)[ \t]+rows[ \t]+from[ \t]+([A-Z0-9_]+)(?:[ \t].*)?\z")


def log_events(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``lines`` with their event in the struct ``event``, NULL where a line can't be read.

    Fields: ``event_time, level, task_id, action, row_count, source_name``.
    Tokens are separated by runs of spaces and tabs and compare without case.
    An invalid date or time, or a number beyond BIGINT, makes a line unreadable.
    """
    def part(i: int) -> F.Column:
        return F.regexp_extract(text_col, EVENT_LINE, i)

    fields = [parse_wall_clock(F.concat_ws(" ", part(1), part(2))).alias("event_time"), F.upper(part(3)).alias("level"),
              part(4).try_cast("bigint").alias("task_id"), F.lower(part(5)).alias("action"),
              part(6).try_cast("bigint").alias("row_count"), F.lower(part(7)).alias("source_name")]
    event = F.struct(*fields)
    readable = event["event_time"].isNotNull() & event["task_id"].isNotNull() & event["row_count"].isNotNull()
    return lines.withColumn("event", F.when(readable, event))


def unmet_demand(words: DataFrame) -> DataFrame:
    """Search words that found nothing, by how often they were used.

    ``(word, searches, brands, top_brand, rank)``; spellings that differ only in
    case or spaces are one word.  Searches are counted per word and brand
    first, so a word used everywhere is combined before it is gathered, and
    the rank is computed over the distinct search counts only.
    """
    word = F.trim(F.regexp_replace(F.lower("targetword"), " +", " "))
    pairs = (words.select(word.alias("word"), "categoryname").where(F.col("word") != "")
             .groupBy("word", "categoryname").agg(F.count(F.lit(1)).alias("n")))
    brand = F.when(F.col("categoryname").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("categoryname").alias("b")))
    demand = pairs.groupBy("word").agg(F.sum("n").alias("searches"), F.count("categoryname").alias("brands"),
                                       F.min(brand)["b"].alias("top_brand"))
    more = Window.orderBy(F.desc("searches")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (demand.groupBy("searches").agg(F.count(F.lit(1)).alias("n"))
             .select("searches", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("rank")))
    return demand.join(ranks, "searches").select("word", "searches", "brands", "top_brand", "rank")


# The same results stated in DuckDB SQL, for the tests.

def keyword_documents_sql(as_of: datetime) -> str:
    r = as_of.isoformat(sep=" ")
    return f"""
SELECT categoryname AS id,
       coalesce(array_to_string(list_sort(list(DISTINCT targetword) FILTER (WHERE targetword IS NOT NULL)), ','), '')
         AS target_words,
       TIMESTAMP '{r}' AS indexed_at
FROM category_words WHERE categoryname IS NOT NULL GROUP BY 1
"""


WORD_COUNT_SQL = """
WITH l AS (SELECT rtrim(value, ' ') AS v FROM task_logs WHERE NOT regexp_full_match(value, ' +'))
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM (SELECT unnest(string_split(v, ' ')) AS word FROM l) GROUP BY 1
"""

LOG_LEVEL_COUNTS_SQL = """
WITH p AS (
  SELECT try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts,
         split_part(substr(value, 21), ' ', 1) AS level,
         substr(value, 20, 1) = ' ' AS sep,
         regexp_full_match(substr(value, 1, 19), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AS shape
  FROM task_logs)
SELECT CAST(ts AS DATE) AS dt, level, CAST(count(*) AS BIGINT) AS lines FROM p
WHERE ts IS NOT NULL AND sep AND shape AND level IN ('INFO', 'WARN', 'ERROR', 'DEBUG')
GROUP BY 1, 2
"""

LOG_EVENTS_SQL = r"""
WITH t AS (SELECT regexp_split_to_array(trim(value, ' ' || chr(9)), '[ \t]+') AS w FROM task_logs)
SELECT try_cast(w[1] || ' ' || w[2] AS TIMESTAMP) AS event_time, upper(w[3]) AS level, try_cast(w[5] AS BIGINT) AS task_id,
       lower(w[6]) AS action, try_cast(w[7] AS BIGINT) AS row_count, lower(w[10]) AS source_name
FROM t WHERE regexp_full_match(w[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND regexp_full_match(w[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND try_cast(w[1] AS DATE) IS NOT NULL AND regexp_full_match(w[3], '(?i)INFO|WARN|ERROR|DEBUG')
  AND regexp_full_match(w[4], '(?i)task') AND regexp_full_match(w[5], '[0-9]+') AND try_cast(w[5] AS BIGINT) IS NOT NULL
  AND regexp_full_match(w[6], '[A-Za-z]+') AND regexp_full_match(w[7], '[0-9]+') AND try_cast(w[7] AS BIGINT) IS NOT NULL
  AND regexp_full_match(w[8], '(?i)rows') AND regexp_full_match(w[9], '(?i)from')
  AND regexp_full_match(w[10], '[A-Za-z0-9_]+')
"""

UNMET_DEMAND_SQL = """
WITH s AS (SELECT trim(regexp_replace(lower(targetword), ' +', ' ', 'g'), ' ') AS word, categoryname AS b
           FROM category_words),
p AS (SELECT word, b, count(*) AS n FROM s WHERE word <> '' GROUP BY 1, 2),
w AS (SELECT word, CAST(sum(n) AS BIGINT) AS searches, count(b) AS brands,
             first(b ORDER BY n DESC, b) FILTER (WHERE b IS NOT NULL) AS top_brand FROM p GROUP BY 1)
SELECT word, searches, brands, top_brand, rank() OVER (ORDER BY searches DESC) AS rank FROM w
"""
