"""Batch enrichment and incremental warehouse loading of poster sales, on Spark.

The library extracts sales without reading customer contact details,
enriches each sale with the films its starship poster appears in (from a
paged JSON catalogue and film documents landed as tables), checks the
result, and merges it into a warehouse table with NULL-aware inserts,
change-triggered updates and audit dates. Every step is a DataFrame
function; :mod:`reelhouse.jobs` runs each one over a folder of tables.
"""
