"""Column-level building blocks: each takes and returns a :class:`pyspark.sql.Column`."""
