"""Common table expressions shared by the SQL statements of several queries (DuckDB dialect)."""

from pairloom.settings import DEFAULT_PAIR_SUM

PAIR_SUM = DEFAULT_PAIR_SUM

_WHITESPACE = r"[ \t\r\n]*"
_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING = r'"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_SCALAR = rf"(?:{_NUMBER}|{_STRING}|true|false|null)"


def _container_pattern(value: str) -> str:
    """Build a regex for JSON arrays and objects whose members match ``value``."""
    item = f"{_WHITESPACE}{value}{_WHITESPACE}"
    member = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:"
    array = rf"\[(?:{item}(?:,{item})*|{_WHITESPACE})\]"
    return rf"(?:{array}|\{{(?:{member}{item}(?:,{member}{item})*|{_WHITESPACE})\}})"


_NESTED = _container_pattern(
    f"(?:{_SCALAR}|{_container_pattern(f'(?:{_SCALAR}|{_container_pattern(_SCALAR)})')})"
)


# Decode the payload up to its first invalid UTF-8 byte (RFC 3629).
_UTF8_CONTINUATION = "[89AB][0-9A-F]"
_PAYLOAD_TEXT_SQL = f"""coalesce(try(decode(payload)), decode(unhex(regexp_extract(hex(payload),
    '^(?:[0-7].|(?:C[2-9A-F]|D.|E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION}|ED[89].'
    || '|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}){_UTF8_CONTINUATION})*'))) || '~')"""


def with_event_number(source: str) -> str:
    """Build SQL that adds ``num`` to ``source``: the decoded number, or null if decoding fails."""
    return rf"""
    SELECT * EXCLUDE (text, field, token), CASE
        WHEN token LIKE '"%' THEN try_cast(
            regexp_extract(try(token ->> '$'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        WHEN regexp_matches(token, '[eE]') THEN try_cast(trunc(token::DOUBLE) AS BIGINT)
        ELSE try_cast(split_part(token, '.', 1) AS BIGINT) END AS num
    FROM (
        SELECT *, {_PAYLOAD_TEXT_SQL} AS text,
            regexp_extract(
                text,
                '^{_WHITESPACE}\{{{_WHITESPACE}({_STRING}){_WHITESPACE}:{_WHITESPACE}({_SCALAR}){_WHITESPACE}\}}',
                ['name', 'value']) AS field,
            CASE
                WHEN regexp_matches(text, '^{_WHITESPACE}\{{{_WHITESPACE}\}}') THEN '0'
                WHEN field['name'] = '' THEN trim(regexp_extract(
                    text, '^{_WHITESPACE}({_STRING}|{_INTEGER}(?:[ \t\r\n]|$))', 1), e' \t\r\n')
                WHEN try(field['name'] ->> '$') IS DISTINCT FROM 'num' THEN NULL
                WHEN field['value'] IN ('null', '""') THEN '0'
                WHEN field['value'] NOT IN ('true', 'false') THEN field['value'] END AS token
        FROM {source})"""


def with_first_value(source: str) -> str:
    """Build SQL that adds ``value`` to ``source``: the first JSON value, up to 3 levels deep."""
    return rf"""
    SELECT * EXCLUDE (token), CASE
        WHEN token = '' THEN NULL
        WHEN len(json_keys(token)) = len(list_distinct(json_keys(token))) THEN token END AS value
    FROM (
        SELECT *, trim(regexp_extract(
            {_PAYLOAD_TEXT_SQL},
            '^{_WHITESPACE}({_NESTED}|{_STRING}|{_SCALAR}(?:[ \t\r\n]|$))', 1), e' \t\r\n') AS token
        FROM {source})"""


def with_integer_fields(source: str, json_expr: str, *field_names: str) -> str:
    """Build SQL that adds a ``decoded`` flag and the named integer fields of ``json_expr``."""
    member = rf'{_WHITESPACE}"(?:{"|".join(field_names)})"{_WHITESPACE}:{_WHITESPACE}(?:{_INTEGER}|null){_WHITESPACE}'
    pattern = rf"^{_WHITESPACE}\{{(?:{member}(?:,{member})*|{_WHITESPACE})\}}"
    fields = ", ".join(f"""if(decoded, try_cast(regexp_extract_all(
            object, '"{name}"{_WHITESPACE}:{_WHITESPACE}({_INTEGER}|null)', 1)[-1] AS BIGINT), NULL)
            AS {name}""" for name in field_names)
    return rf"""
    SELECT * EXCLUDE (object), {fields}
    FROM (
        SELECT *,
            regexp_extract({json_expr}, '{pattern}') AS object,
            coalesce(object <> '' AND len([
                n FOR n IN regexp_extract_all(object, '-?[0-9]+') IF try_cast(n AS BIGINT) IS NULL
            ]) = 0, false) AS decoded
        FROM {source})"""


def pair_totals_sql(source: str, *group_cols: str) -> str:
    """Build SQL that aggregates keyed events into ``events``, ``pairs`` and ``balance`` per key."""
    keys = ", ".join([*group_cols, "pair_sum", "pair_key"])
    return f"""
    SELECT {keys}, events,
        if(pair_key = pair_sum - pair_key, events // 2, least(lows, events - lows)) AS pairs,
        if(pair_key = pair_sum - pair_key, events % 2, events - 2 * lows) AS balance
    FROM (
        SELECT {keys}, count(*) AS events, count(*) FILTER (num = pair_key) AS lows
        FROM {source} GROUP BY ALL)"""


def keyed_events_sql(source: str) -> str:
    """Build SQL that filters decoded rows to the default sum's range and adds their pair keys."""
    return f"""
    SELECT *, {PAIR_SUM} AS pair_sum, least(num, {PAIR_SUM} - num::HUGEINT)::BIGINT AS pair_key
    FROM {source} WHERE num BETWEEN 0 AND {PAIR_SUM}"""


# All raw topic deliveries with their decoded numbers, and the subset that the job accepts.
DELIVERIES_CTE = f"""
decoded AS MATERIALIZED ({with_event_number("raw_messages")}),
taken AS MATERIALIZED ({keyed_events_sql("decoded")})"""

# Deduplicated raw topic records with their decoded numbers.
RECORDS_CTE = f"""
records AS MATERIALIZED ({with_event_number("(SELECT DISTINCT * FROM raw_messages)")})"""

# The events that each job accepts.
JOB_EVENTS_CTE = """
taken AS MATERIALIZED (
    SELECT job_id, pair_sum, pair_topic, e.*, least(num, pair_sum - num) AS pair_key
    FROM number_events e JOIN pairing_jobs USING (topic)
    WHERE num BETWEEN 0 AND pair_sum)"""

# Accepted events with the running balance per key, and the pairs that they form.
PAIRING_STATE_CTE = f"""{JOB_EVENTS_CTE},
traced AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY job_id, num ORDER BY seq) AS occurrence,
        if(num = pair_sum - num, occurrence % 2, sum(if(num = pair_key, -1, 1))
            OVER (PARTITION BY job_id, pair_key ORDER BY seq))::BIGINT AS balance
    FROM taken),
linked AS (
    SELECT a.job_id, a.pair_sum, a.pair_key, a.seq AS first_seq, b.seq AS second_seq,
        a.arrived_at AS first_at, b.arrived_at AS second_at
    FROM traced a JOIN traced b
        ON b.job_id = a.job_id AND b.num = a.pair_sum - a.num
        AND b.occurrence = a.occurrence + if(a.num = a.pair_sum - a.num, a.occurrence % 2, 0)
    WHERE a.seq < b.seq)"""

# The latest change to each saved balance, excluding cleared entries.
SAVED_BALANCES_CTE = """
saved AS MATERIALIZED (
    SELECT *,
        pair_key < 0 OR 2 * pair_key::HUGEINT > pair_sum AS bad_key,
        2 * pair_key::HUGEINT = pair_sum AND balance <> 1 AS bad_midpoint
    FROM (
        SELECT * FROM balance_log
        QUALIFY row_number() OVER (
            PARTITION BY job_id, pair_sum, pair_key ORDER BY change_id DESC) = 1)
    WHERE balance <> 0)"""

# Producer runs with the defaults filled in.
RUNS_CTE = """
runs AS (
    SELECT run_id, message_count,
        coalesce(events_per_second, 1) AS rate,
        coalesce(lower_bound, 0) AS lower,
        coalesce(upper_bound, 12) AS upper,
        coalesce(corrupt_probability, 0.01) AS p,
        0 <= lower AND lower <= upper AND upper <= 4294967295 AS good_bounds
    FROM producer_runs)"""
