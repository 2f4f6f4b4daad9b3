"""Column expression helpers. None of these functions triggers a Spark job."""
