"""Column expressions shared by the jobs: SQL-text normalisation, user and
table naming, and time arithmetic. All are built-in Spark expressions, so
they run inside whole-stage code generation."""
