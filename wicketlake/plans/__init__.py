"""KPI queries and dashboard measures over the flat match and ball tables.

Every function takes DataFrames and returns a DataFrame; nothing is
collected.  ``m`` is a matches table (one row per match, exact repeats
allowed) and ``d`` a deliveries table (one row per ball).
"""
