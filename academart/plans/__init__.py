"""Compositions of the operators: cleaners, star schema, reports."""
