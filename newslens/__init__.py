"""Spark jobs for news articles and their reader comments.

The package turns stored listing and comment-thread pages, flat and nested
article exports, keyword files and model-labelled comments into typed Spark
DataFrames, and answers the questions a newsroom analytics team asks of them:
which words dominate headlines, which comments readers like most, how comments
under each top keyword lean, and which words characterise each sentiment.

Layout:

* ``functions`` - ``Column -> Column`` building blocks (text, literals, HTML).
* ``sources``   - readers for tables, pages, CSV and text files.
* ``operators`` - ``DataFrame -> DataFrame`` operators.
* ``plans``     - table-level jobs taking ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming jobs over page fetches and exports.
"""

__all__ = ["config", "session"]
