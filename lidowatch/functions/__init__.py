"""Column expressions that use only built-in Spark functions, so they run entirely in the JVM."""
