"""The monitor's transformations and queries, one package per domain.

In each package the modules define DataFrame transformations, ``queries`` runs them on a directory of tables, and
``sql`` provides the equivalent queries in plain SQL.
"""
