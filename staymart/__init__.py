"""staymart: a short-term-rental analytics engine on Apache Spark.

The library lands scraped listings, daily availability calendars and
neighbourhood boundary files for any number of cities, cleans and joins
them into a wide listing-day table, models a star schema of hosts,
properties, neighbourhoods, dates and listing-days, and answers questions
about supply, pricing, occupancy, hosts and guests.

Every step is a DataFrame transformation that Spark plans and distributes:

* ``staymart.functions``  column expressions (parsing, calendar parts, WKT)
* ``staymart.operators``  reusable DataFrame operators (dedupe, runs, spatial)
* ``staymart.sources``    readers and writers for landed files and tables
* ``staymart.plans``      the bronze, silver, gold and analysis jobs
* ``staymart.streaming``  incremental and streaming ingestion
* ``staymart.jobs``       one function per job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
