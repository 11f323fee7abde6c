"""loom: batch and streaming sales and text analytics on Spark DataFrames.

The library re-expresses three classic jobs -- a word count with optional case
folding and regex deletion, a reduce-side join of sales to products, and a
map-side (broadcast) join that adds subcategory names -- as composable
``DataFrame -> DataFrame`` operators, plus the data-quality, loading,
reporting and streaming jobs a data team runs around them.

Layout:

* ``loom.sources``   -- table readers, strict tab-separated parsing, text sinks
* ``loom.functions`` -- column expressions (tokens, case folding, pattern deletion,
  report rendering, UTC calendar helpers)
* ``loom.operators`` -- reusable relational operators (aggregations, joins, sorts,
  deduplication, sketches, basket analysis, learning)
* ``loom.plans``     -- end-to-end jobs, each a function of ``(spark, base_dir)``
* ``loom.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
