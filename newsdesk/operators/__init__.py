"""Reusable DataFrame operators: joins, groupings, rankings and phrase matching."""
