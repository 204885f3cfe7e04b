"""DuckDB renderings of the encoders, for stating query results as plain SQL.

The query modules build SQL statements of their results from these snippets, so a test can
run the same question on DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from bidscore import schema


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def os_code(col: str = "os") -> str:
    branches = []
    for code, needles in schema.OS_PATTERNS:
        test = " OR ".join(f"contains({col}, {q(n)})" for n in needles)
        branches.append(f"WHEN {test} THEN {code}")
    return f"(CASE {' '.join(branches)} ELSE 0 END)::INTEGER"


def vocabulary_code(col: str, vocabulary: Sequence[str]) -> str:
    branches = " ".join(f"WHEN contains({col}, {q(v)}) THEN {i + 1}" for i, v in enumerate(vocabulary))
    return f"(CASE {branches} ELSE 0 END)::INTEGER"


def exchange_code(col: str = "exchange") -> str:
    return vocabulary_code(col, schema.KNOWN_EXCHANGES)


def media_code(col: str = "media") -> str:
    return vocabulary_code(col, schema.KNOWN_MEDIA)


def app_or_site_code(col: str = '"appOrSite"') -> str:
    return f"(CASE WHEN {col} = 'app' THEN 1 WHEN {col} = 'site' THEN 2 ELSE 0 END)::INTEGER"


def type_code(col: str = "type") -> str:
    branches = " ".join(f"WHEN {col} = {q(v)} THEN {c}" for v, c in schema.TYPE_CODES)
    return f"(CASE {branches} ELSE {schema.TYPE_UNKNOWN_CODE} END)::INTEGER"


def orientation_code(col: str = "size", square_code: int = 0) -> str:
    w, h = f"{col}[1]", f"{col}[2]"
    return (
        f"(CASE WHEN {w} > {h} THEN 2 WHEN {w} < {h} THEN 3 WHEN {w} = {h} THEN {square_code} "
        "ELSE 0 END)::INTEGER"
    )


def label_code(col: str = "label") -> str:
    return f"CAST({col} AS INTEGER)"


def interest_tokens(col: str = "interests") -> str:
    return (
        f"string_split(coalesce(regexp_replace({col}, 'IAB|-[0-9]*', '', 'g'), 'UNKNOWN'), ',')"
    )


def interest_flag(tokens: str, category: int) -> str:
    return f"CAST(list_contains({tokens}, '{category}') AS INTEGER)"


def array_to_text(col: str = "size") -> str:
    return (
        f"'[' || coalesce(list_aggr(CAST(list_filter({col}, lambda x: x IS NOT NULL) AS VARCHAR[]), "
        "'string_agg', ','), '') || ']'"
    )


def prediction_to_boolean(col: str = "prediction") -> str:
    return f"(CASE WHEN {col} = 0.0 THEN false ELSE true END)"


def split_side(key: str = "request_id", seed: int = schema.SPLIT_SEED, test_percent: int = schema.TEST_PERCENT) -> str:
    h = f"CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"
    return f"(CASE WHEN {h} % 100 >= {100 - test_percent} THEN 'test' ELSE 'train' END)"


def cleaned_requests_cte(source: str = "bid_requests") -> str:
    """A CTE body producing the cleaned model table (means from the whole source)."""
    flags = ", ".join(interest_flag("interests", i) + f' AS "IAB{i}"' for i in schema.INTEREST_CATEGORIES)
    return f"""
    SELECT request_id, "appOrSite", bidfloor, "timestamp", os, size, label, type, interests, media,
           exchange, publisher, {flags}
    FROM (
      SELECT request_id,
             {app_or_site_code()} AS "appOrSite",
             coalesce(bidfloor, (SELECT avg(bidfloor) FROM {source})) AS bidfloor,
             coalesce("timestamp", (SELECT CAST(trunc(avg("timestamp")) AS BIGINT) FROM {source})) AS "timestamp",
             {os_code()} AS os,
             {orientation_code()} AS size,
             {label_code()} AS label,
             {type_code()} AS type,
             {interest_tokens()} AS interests,
             {media_code()} AS media,
             {exchange_code()} AS exchange,
             publisher
      FROM {source}
    )
    """
