"""Jobs: each reads a folder of tables and returns (or writes) a result.

Every job here is a function of ``(spark, tables_dir)`` that composes the
operators of ``irisvec.operators`` into one lazy plan over whole tables.
"""
