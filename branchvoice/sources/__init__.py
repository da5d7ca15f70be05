"""Readers and writers: input tables, saved pages, export files, the warehouse and external databases."""
