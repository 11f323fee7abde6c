"""Reusable DataFrame operators: keyed aggregations, joins, sorts, unions, basket analysis."""
