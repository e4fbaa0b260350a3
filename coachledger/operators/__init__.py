"""Reusable DataFrame operators: metrics, ranking, joins and graph components."""
