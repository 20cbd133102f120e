"""Column expressions for monetary amounts, timestamps, text and geospatial data. All of them run in the JVM."""
