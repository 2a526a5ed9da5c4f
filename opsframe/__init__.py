"""opsframe: data-quality and operations analytics on Spark DataFrames.

Sub-packages:

- ``functions``: column helpers (form text rules, UTC calendars, numbers).
- ``operators``: DataFrame -> DataFrame building blocks (validation,
  cleaning, metrics, inventory, shipping, returns, support, search).
- ``sources``: readers and writers for raw drops and processed tables.
- ``plans``: end-to-end jobs over the operational tables, each taking a
  session and the folder that holds the tables.
- ``streaming``: Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
