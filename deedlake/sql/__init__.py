"""Reference SQL (DuckDB dialect) that states what several jobs return, used to check them.

Each ``.sql`` file in this folder is named for what it computes. Files refer to the input tables
by their stored names (deed_rows, deed_rows_alt, source_files, region_variants, city_labels) and
to shared steps through ``{name}`` includes; ``{macro:expression}`` expands one of the cleaning
rules below, so every file states each rule the same way the Spark expressions do.
"""

from __future__ import annotations

import re
from pathlib import Path

from deedlake.functions.dates import MAX_YEAR, MIN_YEAR
from deedlake.functions.numbers import NUMERIC_PATTERN
from deedlake.functions.text import WHITESPACE_CLASS
from deedlake.schemas import ALTERNATE_HEADERS, CLASS_LABELS, NULL_TOKENS, OTHER_CLASS, STANDARD_HEADERS

HERE = Path(__file__).parent

# Deal-date readings in DuckDB's strptime notation, in the same order as the Spark patterns.
DATE_FORMATS_SQL = [
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "%Y/%m/%d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "%Y-%m-%d"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "%Y-%m-%d %H:%M:%S"),
]


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_q(f'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$')}, '', 'g')"


def _spelling_key(x: str) -> str:
    marks = r"[\x{640}\x{64B}-\x{652}\x{200E}\x{200F}]"
    spaced = f"regexp_replace(regexp_replace({x}, {_q(marks)}, '', 'g'), {_q(f'{WHITESPACE_CLASS}+')}, ' ', 'g')"
    return f"trim(translate({spaced}, 'أإآةى', 'اااهي'))"


def _parse_number(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, {_q(NUMERIC_PATTERN)}) "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _clean_numeric(x: str) -> str:
    return _parse_number(f"replace({_strip(x)}, ',', '')")


def _parse_date(x: str) -> str:
    s = _strip(x)
    readings = ", ".join(
        f"CASE WHEN regexp_full_match({s}, {_q(shape)}) THEN CAST(try_strptime({s}, {_q(fmt)}) AS DATE) END"
        for shape, fmt in DATE_FORMATS_SQL)
    d = f"coalesce({readings})"
    return f"(CASE WHEN year({d}) BETWEEN {MIN_YEAR} AND {MAX_YEAR} THEN {d} END)"


def _null_tokens(c: str) -> str:
    tokens = ", ".join(_q(t) for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"


def _token_null(x: str) -> str:
    tokens = ", ".join(_q(t) for t in NULL_TOKENS)
    return f"(CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END)"


def _exact_round(units: str, count: str, places: int) -> str:
    """Round ``units / 10^10 / count`` half away from zero to ``places`` in whole numbers."""
    num = f"(abs({units}) * {2 * 10 ** places} + CAST({count} AS HUGEINT) * 10000000000)"
    den = f"(CAST({count} AS HUGEINT) * 20000000000)"
    return f"(sign({units}) * CAST({num} // {den} AS DOUBLE) / {10.0 ** places})"


def _exact_units(x: str) -> str:
    """Aggregate: the exact sum of ``x`` in units of 10^-10, as a HUGEINT."""
    return f"sum(CAST({_exact_decimal(x)} * 10000000000 AS HUGEINT))"


def _exact_sum(x: str) -> str:
    """Aggregate: the exact decimal sum of ``x``, as a double."""
    return f"CAST(sum({_exact_decimal(x)}) AS DOUBLE)"


def _exact_decimal(x: str) -> str:
    """A double as the decimal its shortest text spells (DuckDB's direct cast is not exact)."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10))"


def _header_map() -> str:
    rows = [(layout, k, v) for layout, m in (("standard", STANDARD_HEADERS), ("alternate", ALTERNATE_HEADERS))
            for k, v in m.items()]
    return ", ".join(f"({_q(a)}, {_q(b)}, {_q(c)})" for a, b, c in rows)


def _class_label(x: str) -> str:
    labels = " ".join(f"WHEN {_q(ar)} THEN {_q(en)}" for ar, en in CLASS_LABELS.items())
    return f"CASE {x} {labels} ELSE {_q(OTHER_CLASS)} END"


MACROS = {
    "class_label": _class_label,
    "strip": _strip,
    "spelling_key": _spelling_key,
    "parse_number": _parse_number,
    "clean_numeric": _clean_numeric,
    "parse_date": _parse_date,
    "null_tokens": _null_tokens,
    "token_null": _token_null,
    "exact_mean_0": lambda x: _exact_round(_exact_units(x), "count(*)", 0),
    "exact_mean_1": lambda x: _exact_round(_exact_units(x), "count(*)", 1),
    "exact_total_0": lambda x: _exact_round(_exact_units(x), "1", 0),
    "exact_sum": _exact_sum,
}

_MACRO = re.compile(r"\{(\w+):([^{}]*)\}")
_INCLUDE = re.compile(r"\{(\w+)\}")
_TOKEN = re.compile("\x00(\\d+)\x00")


def render(name: str, **params) -> str:
    """The text of ``<name>.sql`` with includes, parameters and macros expanded.

    Expanded text is held aside behind placeholders until the end, so braces inside generated
    regular expressions are never read as includes.
    """
    text = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    held: list[str] = []

    def hold(s: str) -> str:
        held.append(s)
        return f"\x00{len(held) - 1}\x00"

    def unhold(s: str) -> str:
        while _TOKEN.search(s):
            s = _TOKEN.sub(lambda m: held[int(m.group(1))], s)
        return s

    def include(m: re.Match) -> str:
        key = m.group(1)
        if key in params:
            return hold(str(params[key]))
        if key == "header_map":
            return hold(_header_map())
        return hold(render(key, **params))

    while True:
        new = _MACRO.sub(lambda m: hold(MACROS[m.group(1)](unhold(m.group(2)))), text)
        new = _INCLUDE.sub(include, new)
        if new == text:
            return unhold(text)
        text = new


def over_clean_sales(final_sql: str) -> str:
    """``final_sql`` evaluated over the clean_sales and staged_sales relations built from the raw tables."""
    return (
        f"WITH conformed_sales AS ({render('conformed_sales')}),\n"
        "clean_sales AS (SELECT * FROM conformed_sales WHERE price > 0 AND area > 0),\n"
        f"staged_sales AS ({render('staged_sales')})\n"
        f"SELECT * FROM ({final_sql}) AS result"
    )


def query_sql(name: str, **params) -> str:
    """Reference SQL of a mart or table computed from the clean sales."""
    return over_clean_sales(render(name, **params))


# Query name -> the .sql file that states its result.
REFERENCE_SQL_FILES = {
    "clean_numeric": "clean_numeric",
    "parse_deal_date": "parse_deal_date",
    "calendar_keys": "calendar_keys",
    "property_count_default": "property_count_default",
    "classify_property": "classify_property",
    "strip_text": "strip_text",
    "route_layout": "route_layout",
    "normalize_headers": "normalize_headers",
    "rename_columns": "rename_columns",
    "scan_sales_files": "scanned_sales_rows",
    "load_region_mapping": "load_region_mapping",
    "canonicalize_region": "canonicalize_region",
    "split_city_district": "split_city_district",
    "conform_schema": "conformed_sales",
    "write_sales_lake": "clean_sales_table",
    "sales_for_quarter": "sales_for_quarter",
    "ingest_clean_sales": "clean_sales_table",
    "load_sales_warehouse": "clean_sales_table",
    "stage_sales": "staged_sales_table",
    "seasonal_patterns": "seasonal_patterns",
    "emerging_cities": "emerging_cities",
    "deal_size_trends": "deal_size_trends",
    "quality_report": "quality_report",
    "export_marts_csv": "export_marts_csv",
    "incremental_ingest": "clean_sales_table",
    "ingest_profile": "ingest_profile",
    "ingest_audit": "ingest_audit",
    "yearly_city_stats": "yearly_city_stats",
    "city_year_range": "city_year_range",
    "monthly_price_index": "monthly_price_index",
    "district_activity": "district_activity",
    "stream_seasonal_patterns": "seasonal_patterns",
    "check_not_null": "check_not_null",
    "check_accepted_values": "check_accepted_values",
    "read_marts_csv": "seasonal_patterns",
    "rejected_sales": "rejected_sales",
    "seasonal_heatmap": "seasonal_heatmap",
    "seasonal_average": "seasonal_average",
    "top_emerging_cities": "top_emerging_cities",
    "deal_size_series": "deal_size_series",
    "market_kpis": "market_kpis",
    "filter_domains": "filter_domains",
    "translate_region": "translate_region",
    "publish_models": "publish_models",
    "audit_deliveries": "audit_deliveries",
    "deal_size_changes": "deal_size_changes",
    "outperforming_quarters": "outperforming_quarters",
    "region_decision_brief": "region_decision_brief",
    "rebuild_marts": "rebuild_marts",
    "duplicate_references": "duplicate_references",
    "city_spellings": "city_spellings",
    "deduplicate_sales": "distinct_sales",
    "implausible_prices": "implausible_prices",
    "quarter_completeness": "quarter_completeness",
}

# Parameters the jobs use by default.
DEFAULT_PARAMS = {"min_span": 2, "min_base": 10, "year_quarter": 202302, "factor": 100}


def reference_sql(query: str, **params) -> str:
    """Full DuckDB SQL of a query over the stored input tables."""
    return query_sql(REFERENCE_SQL_FILES[query], **{**DEFAULT_PARAMS, **params})
