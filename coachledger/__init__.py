"""Compliance and activity reporting for youth-sports coach programs, on Spark.

Operators are plain functions from DataFrames to DataFrames built from
built-in Spark expressions; ``coachledger.plans`` composes them into the
weekly season activity report, the registration status report and their
follow-up queries; ``coachledger.queries`` exposes each as a function of
(spark, root) over a folder of table extracts.
"""

__version__ = "0.1.0"
