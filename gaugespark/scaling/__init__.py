"""Skew-resistant joins, sorts and aggregations that stay distributed when one key holds most of the rows."""
