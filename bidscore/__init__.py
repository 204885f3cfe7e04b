"""Click prediction on advertising bid-request logs, built on Spark DataFrames.

Subpackages:

* ``functions``  - category encoders and other column expressions
* ``sources``    - table, JSON-line and CSV readers and writers
* ``operators``  - DataFrame-in, DataFrame-out building blocks
* ``plans``      - end-to-end jobs over a folder of request tables
* ``streaming``  - Structured Streaming versions of ingest, scoring and counts
"""

__version__ = "0.1.0"
