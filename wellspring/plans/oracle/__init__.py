"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``.sql`` file here is named for what it computes and reads the raw
tables as views of the same names. Files starting with ``_`` are shared
building blocks, not queries. Two kinds of placeholders keep the files short:
``{{cte:name}}`` inlines another file as a parenthesised subquery, and
``{{fn:arg|arg}}`` expands one of the scalar expressions below. The SQL
states each rule independently of the Spark code (regex groups and strptime
for months, integer arithmetic for half-up ratios), so tests can compare.
"""

from __future__ import annotations

import re
from importlib import resources

WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
ABBREVIATIONS = [m[:3] for m in MONTHS]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _numeric(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _ymd(y: str, m: str, d: str) -> str:
    return f"try_strptime(printf('%04d-%02d-%02d', CAST({y} AS INT), CAST({m} AS INT), CAST({d} AS INT)), '%Y-%m-%d')"


def _month(t: str) -> str:
    """``t`` must already be stripped. Each form: regex, then year, month, day group (0 = day 1)."""
    names = "[" + ", ".join(f"'{n}'" for n in MONTHS + ABBREVIATIONS) + "]"

    def by_name(pat: str, group: int) -> str:
        return f"(((list_position({names}, lower(regexp_extract({t}, '{pat}', {group}))) - 1) % 12) + 1)"

    forms = [
        (r"^(\d{4})-(\d{1,2})$", 1, 2, None, False),
        (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3, False),
        (r"^(\d{1,2})/(\d{4})$", 2, 1, None, False),
        (r"^(\d{4})/(\d{1,2})$", 1, 2, None, False),
        (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3, False),
        (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2, False),
        (r"^(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):[0-5]\d:[0-5]\d$", 1, 2, 3, False),
        (r"^([A-Za-z]{3})-(\d{4})$", 2, 1, None, True),
        (r"^([A-Za-z]{3}) (\d{4})$", 2, 1, None, True),
        (r"^([A-Za-z]+) (\d{4})$", 2, 1, None, True),
        (r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$", 3, 2, 1, True),
    ]
    arms = []
    for pat, yg, mg, dg, named in forms:
        y = f"regexp_extract({t}, '{pat}', {yg})"
        if named:
            m = by_name(pat, mg)
            # a name must be a full month name or its three-letter abbreviation
            guard = f" AND list_position({names}, lower(regexp_extract({t}, '{pat}', {mg}))) IS NOT NULL"
            if "[A-Za-z]{3}" not in pat:
                guard += f" AND list_position({names}, lower(regexp_extract({t}, '{pat}', {mg}))) <= 12"
        else:
            m = f"regexp_extract({t}, '{pat}', {mg})"
            guard = ""
        d = f"regexp_extract({t}, '{pat}', {dg})" if dg else "1"
        arms.append(f"WHEN regexp_matches({t}, '{pat}'){guard} THEN {_ymd(y, m, d)}")
    return f"CAST(date_trunc('month', CASE {' '.join(arms)} END) AS DATE)"


def _period(x: str) -> str:
    pat = r"^(\d{4})-(\d{1,2})$"
    return f"CAST(CASE WHEN regexp_matches({x}, '{pat}') THEN {_ymd(f'regexp_extract({x}, {chr(39)}{pat}{chr(39)}, 1)', f'regexp_extract({x}, {chr(39)}{pat}{chr(39)}, 2)', '1')} END AS DATE)"


def _title(x: str) -> str:
    s = _strip(x)
    return (
        f"array_to_string(list_transform(regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def _dec(x: str, p: str = "10", s: str = "3") -> str:
    """Half-up decimal of a double from its shortest decimal text."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


def _ratio(a: str, b: str, places: str) -> str:
    """Half-up ``a / b`` to ``places`` for integer-valued a and b, as double; NULL when b is 0 or NULL."""
    k = 10 ** int(places)
    A, B = f"CAST({a} AS HUGEINT)", f"CAST({b} AS HUGEINT)"
    return (
        f"(CASE WHEN {B} <> 0 THEN sign({A}) * sign({B}) * "
        f"((2 * abs({A}) * {k} + abs({B})) // (2 * abs({B}))) / {k}.0 END)"
    )


def _units(x: str, scale: str) -> str:
    """An exact decimal as an integer count of 10^-scale units."""
    return f"CAST(({x}) * {10 ** int(scale)} AS HUGEINT)"


EXPRESSIONS = {"strip": _strip, "numeric": _numeric, "month": _month, "period": _period, "title": _title, "dec": _dec, "ratio": _ratio, "units": _units}
_TOKEN = re.compile(r"\{\{(\w+):([^{}]*)\}\}")


def _files() -> dict[str, str]:
    return {e.name[:-4]: e.read_text() for e in resources.files(__package__).iterdir() if e.name.endswith(".sql")}


def expand(text: str, files: dict[str, str] | None = None) -> str:
    files = files if files is not None else _files()

    def sub(match: re.Match) -> str:
        kind, arg = match.group(1), match.group(2)
        if kind == "cte":
            return "(" + expand(files[arg], files) + ")"
        return EXPRESSIONS[kind](*arg.split("|"))

    previous = None
    while previous != text:
        previous, text = text, _TOKEN.sub(sub, text)
    return text


def reference_sql(include_parts: bool = False) -> dict[str, str]:
    """Expanded SQL per query name; building blocks (``_name``) only when asked."""
    files = _files()
    return {name: expand(sql, files) for name, sql in files.items() if include_parts or not name.startswith("_")}
