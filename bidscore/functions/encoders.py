"""Category encoders, written once as Spark SQL expressions.

Each ``*_sql`` function returns an expression string. The same string serves a
standalone ``F.expr`` column and the ``SQLTransformer`` stage inside a saved
model, so training, batch scoring and streaming scoring share one definition.
All encoders are null-safe and compare raw text exactly: no trimming and no
case folding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscore import schema


def ident(name: str) -> str:
    """Quote a column name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string literal for Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _substring_chain(col: str, groups: Sequence[tuple[int, Sequence[str]]], default: int) -> str:
    branches = []
    for code, needles in groups:
        test = " OR ".join(f"contains({ident(col)}, {literal(n)})" for n in needles)
        branches.append(f"WHEN {test} THEN {code}")
    return f"CASE {' '.join(branches)} ELSE {default} END"


def _exact_chain(col: str, pairs: Sequence[tuple[str, int]], default: int) -> str:
    branches = " ".join(f"WHEN {ident(col)} = {literal(v)} THEN {code}" for v, code in pairs)
    return f"CASE {branches} ELSE {default} END"


def label_code_sql(col: str = "label") -> str:
    """true -> 1, false -> 0, null stays null."""
    return f"CAST({ident(col)} AS INT)"


def os_code_sql(col: str = "os", patterns=schema.OS_PATTERNS) -> str:
    """First case-sensitive substring match wins; anything else is 0."""
    return _substring_chain(col, patterns, 0)


def vocabulary_code_sql(col: str, vocabulary: Sequence[str]) -> str:
    """Position (1-based) of the first vocabulary id found as a substring; else 0."""
    return _substring_chain(col, [(i + 1, [v]) for i, v in enumerate(vocabulary)], 0)


def exchange_code_sql(col: str = "exchange", vocabulary: Sequence[str] = schema.KNOWN_EXCHANGES) -> str:
    return vocabulary_code_sql(col, vocabulary)


def media_code_sql(col: str = "media", vocabulary: Sequence[str] = schema.KNOWN_MEDIA) -> str:
    return vocabulary_code_sql(col, vocabulary)


def app_or_site_code_sql(col: str = "appOrSite") -> str:
    """Exact match: app -> 1, site -> 2, else 0."""
    return _exact_chain(col, schema.APP_OR_SITE_CODES, 0)


def type_code_sql(col: str = "type") -> str:
    """Exact match: "0".."3" -> 0..3, CLICK -> 4, else 5."""
    return _exact_chain(col, schema.TYPE_CODES, schema.TYPE_UNKNOWN_CODE)


def orientation_code_sql(col: str = "size", square_code: int = 0) -> str:
    """2 when wider than tall, 3 when taller than wide, square_code for squares, else 0.

    Only the first two elements are read; ``get`` returns null past the end, so
    short arrays and null elements fall through to 0.
    """
    w = f"get({ident(col)}, 0)"
    h = f"get({ident(col)}, 1)"
    return (
        f"CASE WHEN {w} > {h} THEN 2 WHEN {w} < {h} THEN 3 "
        f"WHEN {w} = {h} THEN {int(square_code)} ELSE 0 END"
    )


def interest_tokens_sql(col: str = "interests") -> str:
    """Strip IAB prefixes and -N suffixes, map null to UNKNOWN, split on commas."""
    return (
        f"split(coalesce(regexp_replace({ident(col)}, {literal(schema.INTEREST_STRIP_PATTERN)}, ''), "
        f"{literal(schema.INTEREST_NULL_TOKEN)}), ',', -1)"
    )


def interest_flag_sql(tokens_col: str, category: int) -> str:
    """1 when some token equals the category number as text, else 0."""
    return f"CAST(array_contains({ident(tokens_col)}, {literal(str(category))}) AS INT)"


def interest_categories_sql(tokens_col: str) -> str:
    """Distinct listed top-level categories (1..26) as a sorted int array."""
    valid = ", ".join(literal(str(i)) for i in schema.INTEREST_CATEGORIES)
    return (
        f"array_sort(array_distinct(transform(filter({ident(tokens_col)}, t -> t IN ({valid})), "
        "t -> CAST(t AS INT))))"
    )


def array_to_text_sql(col: str = "size") -> str:
    """[a,b,...] of the non-null elements; null or empty arrays give []."""
    return f"concat('[', concat_ws(',', CAST({ident(col)} AS ARRAY<STRING>)), ']')"


def prediction_to_boolean_sql(col: str = "prediction") -> str:
    """0.0 -> false; any other value, null included -> true."""
    return f"CASE WHEN {ident(col)} = 0.0 THEN false ELSE true END"


def expr(sql: str) -> Column:
    return F.expr(sql)


def os_code(col: str = "os") -> Column:
    return F.expr(os_code_sql(col))


def exchange_code(col: str = "exchange", vocabulary: Sequence[str] = schema.KNOWN_EXCHANGES) -> Column:
    return F.expr(exchange_code_sql(col, vocabulary))


def media_code(col: str = "media", vocabulary: Sequence[str] = schema.KNOWN_MEDIA) -> Column:
    return F.expr(media_code_sql(col, vocabulary))


def app_or_site_code(col: str = "appOrSite") -> Column:
    return F.expr(app_or_site_code_sql(col))


def type_code(col: str = "type") -> Column:
    return F.expr(type_code_sql(col))


def orientation_code(col: str = "size", square_code: int = 0) -> Column:
    return F.expr(orientation_code_sql(col, square_code))


def label_code(col: str = "label") -> Column:
    return F.expr(label_code_sql(col))


def interest_tokens(col: str = "interests") -> Column:
    return F.expr(interest_tokens_sql(col))


def array_to_text(col: str = "size") -> Column:
    return F.expr(array_to_text_sql(col))


def prediction_to_boolean(col: str = "prediction") -> Column:
    return F.expr(prediction_to_boolean_sql(col))
