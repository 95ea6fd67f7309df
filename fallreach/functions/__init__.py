"""Column functions: Spark expressions for single geometries and Arrow UDFs for geometry pairs."""
