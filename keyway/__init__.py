"""Load whitespace-separated text files into keyed tables with Spark.

The package parses raw text lines into int32 ``(first, second)`` records, fits them to a target
table's schema, resolves keys the way a wide-column store does (a key-only table is a set of
pairs; a table keyed on fewer columns keeps the latest write per key) and writes them either as a
repeatable upsert or as a staged, sorted bulk load. It also reports on the load log, the
landing folder and the write log around those loads.

Subpackages:

- ``functions``: column expressions (line parsing, byte encodings, path parts).
- ``sources``: text scans, input tables and the catalog of target tables.
- ``operators``: DataFrame-to-DataFrame steps (parse, key resolution, layout, encodings).
- ``plans``: whole jobs and reports composed from the operators.
- ``streaming``: Structured Streaming versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
