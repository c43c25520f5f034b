"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
platform's tables, plus the job's parameters with their defaults, and returns
the result DataFrame.  Jobs that produce files write them below ``output``
(a fresh folder under ``spark.checkpoint.dir`` when not given)."""
