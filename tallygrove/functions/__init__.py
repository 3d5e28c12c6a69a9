"""Column expressions that run entirely in the JVM and support both batch and streaming DataFrames."""
