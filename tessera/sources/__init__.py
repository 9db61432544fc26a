"""Readers and writers: Parquet tables, CSV and text files, stored tables, sheets and topics."""
