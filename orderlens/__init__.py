"""orderlens: order and return analytics on Spark DataFrames.

Sub-packages:

* ``sources``   - readers with declared schemas and versioned table sinks
* ``functions`` - column expressions (cell cleaning, text folding, statistics helpers)
* ``operators`` - DataFrame -> DataFrame building blocks (orders, returns text, stats, learning)
* ``plans``     - whole jobs that read inputs, run operators and write their tables
* ``streaming`` - Structured Streaming variants of the return-line jobs
"""

__version__ = "0.1.0"
