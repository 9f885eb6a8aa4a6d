"""Batch and streaming analytics over text lines, access logs, count files and
citation graphs, written as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions (tokenizers, strict number parsing, line slicing).
- ``sources``: reading and writing tables, text files, partitioned folders and SQL tables.
- ``operators``: reusable DataFrame operators (counting, top-k, histograms, graph algorithms).
- ``plans``: the end-to-end jobs, each taking a SparkSession and the folder holding its tables.
- ``streaming``: Structured Streaming versions of the counting and filing jobs.
"""

__version__ = "0.1.0"
