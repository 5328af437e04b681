"""Jobs: each takes a SparkSession and the folder of delivered tables and
returns the DataFrame it reports. They wire sources, operators and the stored
tables together; the operators themselves live in ``batchgate.operators``."""
