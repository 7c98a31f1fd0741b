"""DuckDB SQL that states what some jobs return, used to check them.

Each ``.sql`` file sits beside the code of the job it describes.  The
statements read tables registered under their delivered names
(``incident_rows`` and so on) and build on each other through named common
table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SQL_FILES = {
    "typed_incident_rows": _HERE / "operators" / "typed_incident_rows.sql",
    "latest_incident_rows": _HERE / "plans" / "latest_incident_rows.sql",
    "incident_totals": _HERE / "plans" / "incident_totals.sql",
    "invalid_id_values": _HERE / "operators" / "invalid_id_values.sql",
    "null_token_counts": _HERE / "operators" / "null_token_counts.sql",
    "exact_duplicate_rows": _HERE / "operators" / "exact_duplicate_rows.sql",
    "stale_modified_files": _HERE / "operators" / "stale_modified_files.sql",
    "quarantined_rows": _HERE / "operators" / "quarantined_rows.sql",
    "totals_by_month_district": _HERE / "operators" / "totals_by_month_district.sql",
    "top_groups": _HERE / "operators" / "top_groups.sql",
    "first_months": _HERE / "operators" / "first_months.sql",
    "late_arrival_profile": _HERE / "operators" / "late_arrival_profile.sql",
    "version_history": _HERE / "operators" / "version_history.sql",
    "silver_change_set": _HERE / "operators" / "silver_change_set.sql",
}

# Statements that read only the delivered tables.
STANDALONE = ("invalid_id_values", "null_token_counts", "exact_duplicate_rows",
              "stale_modified_files", "quarantined_rows")


def sql_text(name: str) -> str:
    return SQL_FILES[name].read_text()


def with_ctes(final: str, *names: str) -> str:
    """``final`` preceded by the named statements as common table expressions."""
    ctes = ",\n".join(f"{n} AS (\n{sql_text(n)}\n)" for n in names)
    return f"WITH {ctes}\n{final}"


def typed_incident_rows() -> str:
    return with_ctes("SELECT * FROM typed_incident_rows", "typed_incident_rows")


def latest_incident_rows() -> str:
    return with_ctes("SELECT * FROM latest_incident_rows", "typed_incident_rows", "latest_incident_rows")


def incident_totals() -> str:
    return with_ctes("SELECT * FROM incident_totals", "typed_incident_rows", "latest_incident_rows",
                     "incident_totals")


def on_latest(name: str) -> str:
    """A statement over the typed table, with the typed table's statements before it."""
    return with_ctes(f"SELECT * FROM {name}", "typed_incident_rows", "latest_incident_rows", name)


def on_totals(name: str) -> str:
    """A statement over the long-form totals, with the statements they need before it."""
    return with_ctes(f"SELECT * FROM {name}", "typed_incident_rows", "latest_incident_rows",
                     "incident_totals", name)


def on_typed(name: str) -> str:
    """A statement over the typed rows, with the typed rows' statement before it."""
    return with_ctes(f"SELECT * FROM {name}", "typed_incident_rows", name)
