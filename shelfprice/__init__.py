"""Shelf-price jobs on Spark.

``sources`` reads the input tables and files and writes outputs,
``functions`` holds native Column expressions (price text, pack sizes, name
keys), ``operators`` the reusable DataFrame operators (page extraction, crawl
paging, clustering, similarity, name models), ``plans`` one function per job
taking ``(spark, folder)``, and ``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
