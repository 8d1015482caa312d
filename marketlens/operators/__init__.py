"""Table-level operators: ``DataFrame -> DataFrame`` functions built from Spark built-ins."""
