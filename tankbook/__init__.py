"""Tankbook: stock levels, alerts, forecasts and reports from a fuel chain's electronic invoices.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations;
neither writes data. ``sources`` handles I/O, ``plans`` and ``streaming`` are the batch and
streaming jobs that maintain a warehouse, and ``queries`` runs any of them on a directory of tables.
"""

__version__ = "0.1.0"
