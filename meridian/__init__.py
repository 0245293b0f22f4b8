"""meridian: subscription-business analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared table schemas, loaders, incremental extracts, versioned tables
* ``functions`` - column-expression helpers (fiscal calendar, ids, JSON, text)
* ``operators`` - reusable DataFrame -> DataFrame building blocks (history, graphs,
  ranking, classification, checks, privacy)
* ``plans``     - the business jobs: revenue, clickstream, namespaces, product usage,
  sales, workforce, finance, privacy and data quality
* ``streaming`` - Structured Streaming versions of the incremental clickstream jobs
"""

__version__ = "0.1.0"
