"""panelcast: forecasting and backtesting many related daily price series on Spark.

Every public function takes and returns Spark DataFrames, so steps chain with
``DataFrame.transform`` and run unchanged from a laptop to a large cluster.

Subpackages:

* ``sources``   - reading vendor quotes, price files and stored tables; writing
  price files and sample stores.
* ``functions`` - column expressions (cleaning, parsing, logs, labels).
* ``operators`` - DataFrame-to-DataFrame steps: panel cleaning, features,
  splits, evaluation reports, tuning tables and linear models.
* ``plans``     - end-to-end jobs that read a folder of tables and return a result.
* ``streaming`` - incremental versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
