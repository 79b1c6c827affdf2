"""salesyard: a Spark-native sales-order warehouse.

Lands fixed-width, tab- and comma-separated order exports with per-row lineage,
builds a star schema (sales reps, orders, line items, products) from them and from
an XML product catalogue, appends a JSON order feed through checkpointed
Structured Streaming, checks data quality at each stage, and answers business
questions over the result, using DataFrame and Spark SQL operations only.

Subpackages:
    sources     readers of exports, catalogue and feed; managed tables
    functions   column expressions for cleaning, typing, time keys and money
    operators   landing, extracts, products, feed rows, checks, history, quarantine
    plans       business questions, the batch pipeline and job entry points
    streaming   feed streams and their replay-safe sinks
"""
