"""Core utilities for shared storage, table persistence, and skew-resistant joins and ordering."""
