"""Profile, repair and score dirty tables with Spark.

``functions``  column expressions: dates, phones, numbers, money, JSON
``operators``  DataFrame transformations that work on any table
``quality``    data quality rules and scores for each dataset
``plans``      recipes: ordered repair steps, with execution, auditing and search
``learning``   repairs that are learned from the data
``sources``    input tables, job outputs, stored tables and scratch space
``jobs``       ready-to-run batch jobs over a directory of tables
``streaming``  the same repairs for streaming sources
``llm``        optional: filtering, deduplicating, mixing and packing a text corpus
"""

__version__ = "0.1.0"
