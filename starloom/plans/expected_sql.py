"""DuckDB statements that state what some jobs return, used to test them.

Each statement lives in ``sql/<job name>.sql`` beside this module and reads the raw
sources as views named after them (``bank_contacts``, ``school_loans``,
``country_indicators``).
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files("starloom.plans").joinpath("sql")
    out = {}
    if not folder.is_dir():
        return out
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
