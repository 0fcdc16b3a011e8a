"""Stateful streaming operators, and utilities for starting and monitoring streaming queries."""
