"""Spark jobs for tables that mix structured fields with free text.

Packages, in dependency order:

``functions``  column expressions: dates, numbers, tokens, stems, the normal distribution
``sources``    schema definitions, CSV files and stored tables
``operators``  DataFrame transformations that stay distributed under data skew
``analyses``   queries for the complaint, restaurant and sampling studies
``models``     keyword features, classification trees, random forests and hyperparameter tuning
``jobs``       batch entry points that read inputs and write a directory of tables
``streaming``  the same metrics, updated incrementally as data arrives
``plans``      named queries over a directory of tables, each returning one DataFrame
"""

__version__ = "0.1.0"
