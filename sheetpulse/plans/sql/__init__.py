"""Reference SQL (DuckDB) stating what some jobs return, used to test them.

Each file is a query over views named like the tables; ``{daily_series}``
and ``{measures}`` are filled in from the shared pieces here.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_MEASURES = ["cases", "deaths", "recovered", "severe", "tested", "active"]


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _summary_measure(m: str) -> str:
    text = f"regexp_replace(replace({m}, ',', ''), '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"
    return (
        f"COALESCE(CASE WHEN {m} IS NOT NULL AND NOT regexp_full_match({m}, '[\\s\\p{{Z}}]*') "
        f"AND regexp_full_match({text}, '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({text} AS DECIMAL(38, 6)) END, CAST(0 AS DECIMAL(38, 6))) AS {m}"
    )


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over the tables registered as views."""
    series = _read("daily_series")
    polls = (
        "(SELECT DISTINCT feed_id, poll_ts FROM sheet_polls WHERE tab = 'daily' AND \"values\" IS NOT NULL)"
    )
    return {
        "daily_series": series,
        "summary_table": _read("summary_table").replace(
            "{measures}", ",\n       ".join(_summary_measure(m) for m in _MEASURES)
        ),
        "detect_changes": _read("detect_changes")
        .replace("{daily_series}", series)
        .replace("series_polls", polls),
        "territory_totals": _read("territory_totals").replace("{daily_series}", series),
        "alert_high_water": _read("alert_high_water"),
        "feed_poll_health": _read("feed_poll_health"),
    }
