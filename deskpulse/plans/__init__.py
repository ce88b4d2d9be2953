"""Compositions of operators into the star schema, runnable jobs and the daily refresh."""
