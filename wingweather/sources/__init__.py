"""Readers and writers: input files, stored tables, the weather service and a database."""
