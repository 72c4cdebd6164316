"""Jobs over an input folder: each function takes ``(spark, tables_dir)``,
reads the tables it needs and returns its result as a DataFrame."""
