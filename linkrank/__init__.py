"""linkrank: link-graph ranking and table sorting as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (whitespace tokenisation, line classes).
* ``sources``   - readers and writers (text lines, CSV tables, rank CSV).
* ``operators`` - DataFrame-to-DataFrame steps (edges, ranks, sorting, sketches).
* ``plans``     - whole computations: PageRank, batch jobs, reports.
* ``streaming`` - Structured Streaming versions of ingestion and ranking.
"""

__version__ = "0.1.0"
