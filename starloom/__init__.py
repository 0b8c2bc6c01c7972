"""starloom: turn raw contact extracts, a wide loan sheet and nested indicator documents
into a validated star-schema warehouse with Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions (missing tokens, number and date parsing, booleans).
* ``operators`` - DataFrame to DataFrame steps (renames, reshaping, latest row per key,
  dense surrogate keys, table contracts).
* ``sources``   - readers for the raw files and the warehouse sinks.
* ``plans``     - the pipelines, warehouse tables and reports built from the operators.
* ``streaming`` - Structured Streaming versions of the contact and indicator loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
