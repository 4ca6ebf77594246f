"""shoreflow: cleaning, routing and summarising sensor, order and word event feeds on Spark.

The same DataFrame operators serve batch tables and Structured Streaming
queries. Sub-packages:

- ``functions``: column expressions (decoding, strict number and time parsing)
- ``operators``: DataFrame -> DataFrame transforms (validation, joins, reports)
- ``sources`` / ``sinks``: topics, tables, files and databases
- ``streaming``: long-running jobs with checkpoints
- ``plans``: named queries wiring a data folder's tables to the operators
"""

__version__ = "0.1.0"
