"""Column expression helpers. None of them reads data or triggers a Spark job."""
