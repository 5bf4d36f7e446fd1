"""Readers and writers: snapshot CSV, feed tables, lake CSV, JSON pages, JDBC."""
