"""repolook: a Spark engine for a repository-catalog lookup service.

It cleans repository listings into catalogs, encodes names as features,
trains and applies a name classifier, relays and logs broker messages,
and monitors a linear model on a stream of labelled samples.  Every job
is a DataFrame plan; streams use Structured Streaming.
"""

__version__ = "0.1.0"
