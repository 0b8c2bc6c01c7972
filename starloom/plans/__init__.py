"""Pipelines, warehouse tables and reports composed from the operators.

* ``banking``    - campaign contacts: clean, client dimension, campaign fact, conversion reports.
* ``loans``      - the wide school loan sheet: unpivot, parse, pivot, school dimension, loan fact.
* ``indicators`` - nested country documents: flatten, clean, country and indicator dimensions, fact.
* ``warehouse``  - the eight table specs, the checks across them and the staged full refresh.
* ``incremental`` - contacts loaded day by day into stored tables, and their history.
* ``quality``    - the profile of every raw column.
* ``models``     - subscription propensity and client segments with Spark ML.
* ``jobs``       - every job as a function of (spark, source location).
"""
