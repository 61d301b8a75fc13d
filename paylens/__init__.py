"""paylens: Spark jobs over raw order and payment feeds.

The library reads the orders feed (semicolon CSV) and the payments feed
(JSON Lines with a nested fraud assessment) against declared text schemas,
types and conforms them with built-in Spark expressions, and builds the
refused-but-legitimate payments report together with the data-quality,
reconciliation, behaviour, streaming and modelling jobs that surround it.

Every operator is a plain function from DataFrame to DataFrame (or from
Column to Column) so that Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
