"""layerhouse: a layered (bronze, silver, gold) sales warehouse built on Spark DataFrames.

Sub-packages:

* ``functions`` -- column-level cleansing expressions (trim, decode, repair, ...).
* ``operators`` -- reusable DataFrame operators (latest row per key, validity
  ranges, dense surrogate keys, skew-aware key lookups, quality-check families,
  heavy-hitter sketches).
* ``sources`` -- typed readers for the source tables and for raw CSV extracts.
* ``plans`` -- the sales warehouse itself: silver and gold builds, reports,
  quality suites, staged loads and one job function per published query.
* ``streaming`` -- Structured Streaming versions of the sales loads.

``python -m layerhouse <job> <source_dir>`` runs one job from the command line.
"""

__version__ = "0.1.0"
