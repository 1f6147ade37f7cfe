"""Reusable DataFrame operators.

Single Spark calls (select, filter, join, groupBy, union, unpivot) are used
directly in the jobs; the operators here are the compositions that recur.
"""
