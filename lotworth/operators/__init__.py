"""Reusable DataFrame transformations. Column names come from arguments or ``ColumnRoles``."""
