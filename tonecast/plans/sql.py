"""SQL statements of what the jobs return, written for DuckDB over the same
tables registered as views under their names, with the session time zone
set to UTC. Tests compare each job with its statement.

Jobs whose result depends on a fitted model, on hashing or on the clock
have no statement here.
"""

from __future__ import annotations

# Label before the first comma, text after it (null without a comma).
PARSED_LINES_SQL = """
SELECT line_id, file_name, line_no, value,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS sentiment,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS text
FROM training_lines
"""

USABLE_LINES_SQL = f"""
SELECT * FROM ({PARSED_LINES_SQL})
WHERE sentiment IS NOT NULL AND sentiment <> '' AND sentiment <> 'neutral' AND text IS NOT NULL
"""

READ_LABELED_LINES_SQL = "SELECT line_id, value FROM training_lines"

PARSE_LABELED_LINES_SQL = f"SELECT line_id, sentiment, text FROM ({PARSED_LINES_SQL})"

DROP_UNUSABLE_LABELS_SQL = f"SELECT line_id, sentiment, text FROM ({USABLE_LINES_SQL})"

CLASS_SIZES_SQL = f"""
SELECT n_positive, n_negative, least(n_positive, n_negative) AS n_minority FROM (
  SELECT CAST(count_if(sentiment = 'positive') AS BIGINT) AS n_positive,
         CAST(count_if(sentiment = 'negative') AS BIGINT) AS n_negative
  FROM ({USABLE_LINES_SQL}))
"""

LIMIT_PER_CLASS_SQL = f"""
SELECT line_id, sentiment, text FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY line_id) AS rn FROM ({USABLE_LINES_SQL}))
WHERE rn <= 1000
"""

BALANCE_CLASSES_SQL = f"""
WITH u AS ({USABLE_LINES_SQL}),
     m AS (SELECT least(count_if(sentiment = 'positive'), count_if(sentiment = 'negative')) AS m FROM u)
SELECT line_id, sentiment, text FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY line_id) AS rn
  FROM u WHERE sentiment IN ('positive', 'negative'))
WHERE rn <= (SELECT m FROM m)
"""

REJECTED_TRAINING_LINES_SQL = f"""
SELECT line_id, file_name, line_no, value FROM ({PARSED_LINES_SQL})
WHERE NOT coalesce(sentiment IN ('positive', 'negative') AND text IS NOT NULL, false)
"""

INDEX_LABELS_SQL = f"""
WITH u AS ({USABLE_LINES_SQL}),
     c AS (SELECT sentiment, count(*) AS n FROM u GROUP BY sentiment),
     r AS (SELECT sentiment, CAST(row_number() OVER (ORDER BY n DESC, sentiment) - 1 AS DOUBLE) AS label FROM c)
SELECT u.line_id, u.sentiment, r.label FROM u JOIN r USING (sentiment)
"""

# Delete all but ASCII letters, digits, underscore and ASCII whitespace.
_CLEANED = "lower(regexp_replace(value, '[^A-Za-z0-9_ \\t\\n\\v\\f\\r]', '', 'g'))"

CLEAN_TEXT_SQL = f"SELECT line_id, {_CLEANED} AS cleaned_text FROM headline_lines"

TOKENIZE_SQL = f"""
SELECT line_id,
       CASE WHEN c = '' THEN ['']
            WHEN regexp_replace(c, '[ \\t\\n\\v\\f\\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split_regex(regexp_replace(c, '[ \\t\\n\\v\\f\\r]+$', ''), '[ \\t\\n\\v\\f\\r]') END AS words
FROM (SELECT line_id, {_CLEANED} AS c FROM headline_lines)
"""

TO_EVENT_TIME_SQL = "SELECT line_id, landed_at AS event_time FROM headline_lines"

READ_HEADLINE_STREAM_SQL = "SELECT line_id, value FROM headline_lines"

_ARTICLES_SQL = """
SELECT poll_id, http_status, CAST(i - 1 AS INTEGER) AS pos,
       json_extract_string(body, '$.articles[' || (i - 1) || '].title') AS value
FROM (SELECT poll_id, http_status, body,
             unnest(range(1, CAST(json_array_length(body, '$.articles') AS BIGINT) + 1)) AS i
      FROM feed_polls
      WHERE json_valid(body) AND json_type(body, '$.articles') = 'ARRAY')
"""

EXTRACT_HEADLINES_SQL = f"SELECT poll_id, pos, value FROM ({_ARTICLES_SQL})"

DROP_EMPTY_HEADLINES_SQL = f"SELECT poll_id, pos, value FROM ({_ARTICLES_SQL}) WHERE value <> ''"

LAND_FEED_HEADLINES_SQL = f"""
SELECT unnest(string_split_regex(regexp_replace(value, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS value
FROM ({_ARTICLES_SQL}) WHERE http_status BETWEEN 200 AND 299 AND value <> ''
"""

FAILED_FEED_POLLS_SQL = """
SELECT poll_id, fetched_at,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM feed_polls
WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 OR body IS NULL OR NOT json_valid(body)
"""

READ_RESULTS_SQL = "SELECT timestamp, value, sentiment FROM scored_headlines"

WRITE_SCORED_STREAM_SQL = "SELECT timestamp, value, sentiment, source, batch_id FROM scored_headlines"

WRITE_HEADLINE_LINES_SQL = "SELECT value FROM scored_headlines WHERE value IS NOT NULL"

FILTER_SENTIMENT_SQL = (
    "SELECT timestamp, value, sentiment, source, batch_id FROM scored_headlines "
    "WHERE sentiment IN ('positive', 'negative')"
)

_DECODED = (
    "CASE WHEN prediction = 0.0 THEN 'negative' WHEN prediction = 1.0 THEN 'positive' ELSE 'unknown' END"
)

SELECT_RESULTS_SQL = f"SELECT row_id, scored_at AS timestamp, value, {_DECODED} AS sentiment FROM model_outputs"

DECODE_PREDICTION_SQL = f"SELECT row_id, {_DECODED} AS sentiment FROM model_outputs"


def _pct(part: str, total: str) -> str:
    return f"CASE WHEN {total} = 0 THEN '0.0%' ELSE printf('%.1f', {part} / {total} * 100.0) || '%' END"


SENTIMENT_KPIS_SQL = f"""
SELECT total, n_positive, n_negative,
       {_pct('CAST(n_positive AS DOUBLE)', 'total')} AS positive_pct,
       {_pct('CAST(n_negative AS DOUBLE)', 'total')} AS negative_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS total,
             CAST(count_if(sentiment = 'positive') AS BIGINT) AS n_positive,
             CAST(count_if(sentiment = 'negative') AS BIGINT) AS n_negative
      FROM scored_headlines)
"""

BATCH_POSITIVE_SHARE_SQL = f"""
SELECT batch_id, n, n_positive, {_pct('CAST(n_positive AS DOUBLE)', 'n')} AS positive_pct
FROM (SELECT batch_id, CAST(count(*) AS BIGINT) AS n, CAST(count_if(sentiment = 'positive') AS BIGINT) AS n_positive
      FROM scored_headlines GROUP BY batch_id)
"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment, n, n / sum(n) OVER () AS share
FROM (SELECT sentiment, CAST(count(*) AS BIGINT) AS n FROM scored_headlines
      WHERE sentiment IS NOT NULL GROUP BY sentiment)
"""

NET_SENTIMENT_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(timestamp) / 60000000) AS BIGINT) * 60000000) AS timestamp,
       CAST(count_if(sentiment = 'positive') - count_if(sentiment = 'negative') AS BIGINT) AS net_sentiment
FROM scored_headlines GROUP BY 1
"""

FILL_TIME_GAPS_SQL = f"""
WITH s AS ({NET_SENTIMENT_SQL}),
     g AS (SELECT unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 MINUTE)) AS timestamp FROM s)
SELECT g.timestamp, CAST(coalesce(s.net_sentiment, 0) AS BIGINT) AS net_sentiment
FROM g LEFT JOIN s USING (timestamp)
"""

MINUTE_SENTIMENT_SERIES_SQL = f"""
SELECT timestamp, net_sentiment,
       avg(net_sentiment) OVER (ORDER BY timestamp ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trend
FROM ({FILL_TIME_GAPS_SQL})
"""

SENTIMENT_TREND_SQL = f"SELECT timestamp, trend FROM ({MINUTE_SENTIMENT_SERIES_SQL})"

LATEST_HEADLINES_SQL = """
SELECT timestamp, value, sentiment FROM scored_headlines
ORDER BY timestamp DESC, value ASC NULLS FIRST, sentiment ASC NULLS FIRST LIMIT 10
"""

# Words per class of the raw headlines, as in the term reports: a trailing
# 's cut, digit-only words dropped, stop words still in.
_WORD_LISTS_SQL = """
SELECT row_number() OVER () AS doc, sentiment,
       list_filter(
         list_transform(regexp_extract_all(value, '[\\pL\\pN_][\\pL\\pN_'']*'),
                        lambda w: CASE WHEN suffix(lower(w), '''s') THEN w[1:length(w) - 2] ELSE w END),
         lambda w: NOT regexp_full_match(w, '\\p{Nd}+')) AS words
FROM scored_headlines
WHERE value IS NOT NULL AND sentiment IN ('positive', 'negative')
"""

TERM_COUNTS_SQL = f"""
SELECT sentiment, term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT sentiment, unnest(words) AS term FROM ({_WORD_LISTS_SQL}))
WHERE lower(term) NOT IN (SELECT term FROM stop_terms)
GROUP BY sentiment, term
"""


def _folded(counts_sql: str, p: str = "") -> str:
    """CTEs folding ``counts_sql`` (``sentiment, term, n``) per class, names
    prefixed by ``p``: ``{p}mapped`` maps each lower-case form to its group
    and ``{p}folded`` holds ``sentiment, grp, n, term`` per merged group."""
    return f"""
    {p}c AS ({counts_sql}),
    {p}l AS (SELECT sentiment, term, n, lower(term) AS low FROM {p}c),
    {p}groups AS (SELECT DISTINCT sentiment, low FROM {p}l),
    {p}mapped AS (
      SELECT l.sentiment, l.low,
             CASE WHEN g.low IS NOT NULL THEN g.low ELSE l.low END AS grp,
             CASE WHEN g.low IS NOT NULL THEN l.term[1:length(l.term) - 1] ELSE l.term END AS spelling,
             l.n
      FROM {p}l l LEFT JOIN {p}groups g
        ON g.sentiment = l.sentiment AND suffix(l.low, 's') AND NOT suffix(l.low, 'ss')
       AND g.low = l.low[1:length(l.low) - 1]),
    {p}spell AS (SELECT sentiment, grp, spelling, sum(n) AS n FROM {p}mapped GROUP BY ALL),
    {p}folded AS (
      SELECT sentiment, grp, CAST(sum(n) AS BIGINT) AS n, arg_min(spelling, (-n, spelling)) AS term
      FROM {p}spell GROUP BY sentiment, grp)"""


FOLD_TERM_VARIANTS_SQL = f"WITH {_folded(TERM_COUNTS_SQL)} SELECT sentiment, term, n FROM folded"

_PAIR_COUNTS_SQL = f"""
SELECT sentiment, w1 || ' ' || w2 AS term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT sentiment, words[i] AS w1, words[i + 1] AS w2
      FROM (SELECT sentiment, words, unnest(range(1, length(words))) AS i FROM ({_WORD_LISTS_SQL})))
WHERE lower(w1) NOT IN (SELECT term FROM stop_terms) AND lower(w2) NOT IN (SELECT term FROM stop_terms)
GROUP BY sentiment, term
"""


def _ll(k: str, n: str, x: str) -> str:
    """L(k, n, x) = k ln x + (n - k) ln(1 - x), each log argument floored at 1e-10."""
    return (
        f"(({k}) * ln(greatest(CAST({x} AS DOUBLE), 1e-10)) "
        f"+ (({n}) - ({k})) * ln(greatest(1.0 - CAST({x} AS DOUBLE), 1e-10)))"
    )


_SCORE = (
    f"2 * ({_ll('c12', 'c1', 'c12 / c1')} + {_ll('c2 - c12', 'total - c1', '(c2 - c12) / (total - c1)')}"
    f" - {_ll('c12', 'c1', 'c2 / total')} - {_ll('c2 - c12', 'total - c1', 'c2 / total')})"
)

_PHRASES_SQL = f"""
WITH {_folded(TERM_COUNTS_SQL)},
{_folded(_PAIR_COUNTS_SQL, "p_")},
word_groups AS MATERIALIZED (
  SELECT m.sentiment, m.low, m.grp, CAST(f.n AS DOUBLE) AS n
  FROM (SELECT DISTINCT sentiment, low, grp FROM mapped) m JOIN folded f USING (sentiment, grp)),
totals AS MATERIALIZED (SELECT sentiment, CAST(sum(n) AS DOUBLE) AS total FROM c GROUP BY sentiment),
pair_words AS (
  SELECT p.sentiment, p.term, CAST(p.n AS DOUBLE) AS c12, w1.grp AS g1, w2.grp AS g2,
         w1.n AS c1, w2.n AS c2, t.total
  FROM p_folded p
  JOIN word_groups w1 ON w1.sentiment = p.sentiment AND w1.low = lower(split_part(p.term, ' ', 1))
  JOIN word_groups w2 ON w2.sentiment = p.sentiment AND w2.low = lower(split_part(p.term, ' ', 2))
  JOIN totals t ON t.sentiment = p.sentiment),
scored AS (
  SELECT *, CASE WHEN c1 = total OR c2 = total THEN 0.0 ELSE {_SCORE} END AS score FROM pair_words),
phrases AS (SELECT sentiment, term, CAST(c12 AS BIGINT) AS n, score, g1, g2 FROM scored WHERE score > 30)"""

COLLOCATIONS_SQL = _PHRASES_SQL + " SELECT sentiment, term, n, score FROM phrases"

TOP_TERMS_SQL = (
    _PHRASES_SQL
    + """,
    taken AS (SELECT sentiment, grp, sum(n) AS taken FROM (
                SELECT sentiment, g1 AS grp, n FROM phrases UNION ALL SELECT sentiment, g2, n FROM phrases)
              GROUP BY ALL),
    entries AS (
      SELECT f.sentiment, f.term, CAST(f.n - coalesce(t.taken, 0) AS BIGINT) AS n
      FROM folded f LEFT JOIN taken t USING (sentiment, grp)
      UNION ALL SELECT sentiment, term, n FROM phrases),
    top AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) AS rk
            FROM entries WHERE n > 0)
    SELECT sentiment, term, n, n / max(n) OVER (PARTITION BY sentiment) AS weight FROM top WHERE rk <= 200
"""
)


SENTIMENT_SUBTOTALS_SQL = """
SELECT concat_ws('+', CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(day) = 0 THEN 'day' END,
                 CASE WHEN grouping(sentiment) = 0 THEN 'sentiment' END)
         || CASE WHEN grouping(source, day, sentiment) = 7 THEN 'all' ELSE '' END AS level,
       source, day, sentiment, count(*) AS n, count(DISTINCT value) AS n_headlines
FROM (SELECT source, CAST(timestamp AS DATE) AS day, sentiment, value FROM scored_headlines)
GROUP BY CUBE (source, day, sentiment)
HAVING count(*) > 0
"""

TREND_AT_LANDING_SQL = f"""
SELECT line_id, landed_at, s.timestamp AS minute, trend
FROM headline_lines ASOF LEFT JOIN ({MINUTE_SENTIMENT_SERIES_SQL}) s ON landed_at >= s.timestamp + INTERVAL 1 MINUTE
"""


def oracle_queries() -> dict[str, str]:
    """Job name to the statement of what it returns."""
    return {
        "read_labeled_lines": READ_LABELED_LINES_SQL,
        "parse_labeled_lines": PARSE_LABELED_LINES_SQL,
        "drop_unusable_labels": DROP_UNUSABLE_LABELS_SQL,
        "class_sizes": CLASS_SIZES_SQL,
        "limit_per_class": LIMIT_PER_CLASS_SQL,
        "balance_classes": BALANCE_CLASSES_SQL,
        "rejected_training_lines": REJECTED_TRAINING_LINES_SQL,
        "index_labels": INDEX_LABELS_SQL,
        "clean_text": CLEAN_TEXT_SQL,
        "tokenize": TOKENIZE_SQL,
        "to_event_time": TO_EVENT_TIME_SQL,
        "read_headline_stream": READ_HEADLINE_STREAM_SQL,
        "extract_headlines": EXTRACT_HEADLINES_SQL,
        "drop_empty_headlines": DROP_EMPTY_HEADLINES_SQL,
        "land_feed_headlines": LAND_FEED_HEADLINES_SQL,
        "land_feed_stream": LAND_FEED_HEADLINES_SQL,
        "failed_feed_polls": FAILED_FEED_POLLS_SQL,
        "read_results": READ_RESULTS_SQL,
        "write_scored_stream": WRITE_SCORED_STREAM_SQL,
        "write_headline_lines": WRITE_HEADLINE_LINES_SQL,
        "filter_sentiment": FILTER_SENTIMENT_SQL,
        "select_results": SELECT_RESULTS_SQL,
        "decode_prediction": DECODE_PREDICTION_SQL,
        "sentiment_kpis": SENTIMENT_KPIS_SQL,
        "stream_sentiment_kpis": SENTIMENT_KPIS_SQL,
        "format_percent": BATCH_POSITIVE_SHARE_SQL,
        "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
        "net_sentiment": NET_SENTIMENT_SQL,
        "stream_net_sentiment": NET_SENTIMENT_SQL,
        "fill_time_gaps": FILL_TIME_GAPS_SQL,
        "sentiment_trend": SENTIMENT_TREND_SQL,
        "minute_sentiment_series": MINUTE_SENTIMENT_SERIES_SQL,
        "latest_headlines": LATEST_HEADLINES_SQL,
        "sentiment_subtotals": SENTIMENT_SUBTOTALS_SQL,
        "trend_at_landing": TREND_AT_LANDING_SQL,
        "term_counts": TERM_COUNTS_SQL,
        "fold_term_variants": FOLD_TERM_VARIANTS_SQL,
        "collocations": COLLOCATIONS_SQL,
        "top_terms": TOP_TERMS_SQL,
    }
