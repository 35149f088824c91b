"""Jobs composed from sources and operators.

Each function taking ``(spark, folder)`` is a *query*: it reads a folder of input tables (see
``sources.tables.Tables``) and returns a DataFrame. Queries that write files use a new folder under
the checkpoint directory. The underlying jobs take the output path as an argument.
"""
