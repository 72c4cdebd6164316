"""DataFrame operators of the advisor. Each takes and returns DataFrames and
leaves physical planning to Catalyst."""
