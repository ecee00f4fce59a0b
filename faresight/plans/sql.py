"""Shared DuckDB fragments for reference SQL, spelled out once.

They restate the library's rules in DuckDB syntax: the missing-value
tokens, Python-style white space stripping and the scrub-and-parse rule.
"""

from faresight.functions.text import MISSING_TOKENS

_TOKENS = ", ".join(f"'{t}'" for t in ("",) + MISSING_TOKENS)
# Python str.strip() white space as an RE2 class.
WS = r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def fill_key(c: str) -> str:
    return f"CASE WHEN {missing(c)} THEN 'Unknown' ELSE {strip(c)} END"


def money(c: str) -> str:
    scrubbed = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return (f"CASE WHEN NOT {missing(c)} AND regexp_full_match({scrubbed}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({scrubbed} AS DOUBLE) END")


ISO_RE = r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?(?:[+-]\d{2}:?\d{2}|Z)?"


def iso_ts(c: str) -> str:
    s = strip(c)
    rebuilt = (f"regexp_extract({s}, '^{ISO_RE}$', 1) || '-' || regexp_extract({s}, '^{ISO_RE}$', 2) || '-' || "
               f"regexp_extract({s}, '^{ISO_RE}$', 3) || ' ' || "
               f"coalesce(nullif(regexp_extract({s}, '^{ISO_RE}$', 4), ''), '00') || ':' || "
               f"coalesce(nullif(regexp_extract({s}, '^{ISO_RE}$', 5), ''), '00') || ':' || "
               f"coalesce(nullif(regexp_extract({s}, '^{ISO_RE}$', 6), ''), '00')")
    return f"CASE WHEN regexp_full_match({s}, '{ISO_RE}') THEN TRY_CAST({rebuilt} AS TIMESTAMP) END"


def slash_ts(c: str, day_first: bool) -> str:
    s = strip(c)
    pat = r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})"
    d, m = (1, 2) if day_first else (2, 1)
    rebuilt = (f"regexp_extract({s}, '^{pat}$', 3) || '-' || regexp_extract({s}, '^{pat}$', {m}) || '-' || "
               f"regexp_extract({s}, '^{pat}$', {d}) || ' ' || regexp_extract({s}, '^{pat}$', 4) || ':' || "
               f"regexp_extract({s}, '^{pat}$', 5) || ':00'")
    return f"CASE WHEN regexp_full_match({s}, '{pat}') THEN TRY_CAST({rebuilt} AS TIMESTAMP) END"


def repaired_total(b: str, x: str, t: str) -> str:
    nb, nx, nt = (f"(CASE WHEN NOT isnan({v}) THEN {v} END)" for v in (b, x, t))
    return f"CASE WHEN {nt} IS NULL OR {nt} = 0 THEN {nb} + {nx} ELSE {nt} END"


def season(ts: str) -> str:
    md = f"(month({ts}) * 100 + day({ts}))"
    return (f"CASE WHEN {ts} IS NULL THEN 'Unknown' WHEN {md} BETWEEN 401 AND 430 THEN 'Eid_ul_Fitr' "
            f"WHEN {md} BETWEEN 601 AND 731 THEN 'Eid_ul_Adha_Summer' "
            f"WHEN {md} >= 1215 OR {md} <= 115 THEN 'Winter_Holiday' ELSE 'Regular' END")


def nn(c: str) -> str:
    """NaN read as null."""
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"
