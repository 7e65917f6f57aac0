"""Readers with explicit schemas, and writers that publish output atomically."""
