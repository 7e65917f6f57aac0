"""JVM-native column expressions for batch and streaming DataFrames, plus Arrow helpers."""
