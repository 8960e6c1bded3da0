"""carelake: a PySpark medallion pipeline for healthcare files.

Raw snapshot files and incremental feeds land in a *bronze* layer, are cleaned
and kept as slowly changing dimensions in *silver*, and are joined and
summarised into reporting tables in *gold*.  Every transform is a lazy
DataFrame function; only the ``Lake`` and the streaming jobs touch storage.

Subpackages:

* ``functions`` – column expressions (text cleaning, parsing, ages).
* ``operators`` – schema-agnostic DataFrame operators (deduplication,
  profiling, validation, Type 1 / Type 2 merges, point-in-time joins,
  connected components, approximate aggregates).
* ``sources``   – snapshot and feed readers, schema pinning, the table store.
* ``streaming`` – Structured Streaming ingestion and stateful feed jobs.
* ``plans``     – the healthcare jobs of each layer and the end-to-end run.
"""

__version__ = "0.1.0"
