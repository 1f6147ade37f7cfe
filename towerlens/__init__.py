"""towerlens: subscriber and retail-network analytics on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   -- table reads, dated scans, snapshot selection and atomic exports.
* ``functions`` -- column expressions (bands, keys, channel rules, periods).
* ``operators`` -- reusable relational, statistical, sampling, pairwise,
  geometric and model operators.
* ``plans``     -- the business jobs built from them (outlet planning,
  recharge composition, pilot take-up, package recommendation, site
  coverage, lapse prediction and segmentation).
* ``streaming`` -- the incremental recharge composition.

Every ``run_*`` function takes ``(spark, data_dir)`` where ``data_dir`` holds
one Parquet dataset per table, and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
