"""Star-schema warehouses on PySpark: profile, prepare, load, maintain and report."""
