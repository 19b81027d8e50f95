"""labsieve: cleaning and screening laboratory test results with Spark.

Result workbooks arrive from collection sites as text cells.  The library
types them (``operators.normalize``), compares results with each analysis's
normal range and finds patients with several abnormal analyses
(``operators.screening``), reports on deliveries, data quality and
quality-control samples (``operators.deliveries``, ``operators.statistics``),
keeps staged, quarantined and decoded tables that refresh as one unit
(``sources.tables``), reads and writes workbooks inside Spark tasks
(``sources.workbooks``), and runs the intake continuously with Structured
Streaming (``streaming``).  ``plans`` holds ready jobs over an intake folder;
``python -m labsieve`` runs them from the command line.
"""
