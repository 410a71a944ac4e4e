"""fleetspark: Spark jobs for moving a vehicle fleet from combustion to electric.

The package is organised by what each layer does:

* ``functions`` - column expressions (text, numbers, dates, bands, geometry).
* ``sources``   - table contracts, catalog loading and table sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, features,
  joins, statistics, validation, profiling, analytics, modelling, scoring).
* ``plans``     - end-to-end jobs: each reads the catalog from a folder and
  returns the job's result as a DataFrame.
* ``streaming`` - Structured Streaming versions of the scoring and feature jobs.
"""

__version__ = "0.1.0"
