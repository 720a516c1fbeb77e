"""Readers and writers: tables, CSV extracts, message logs and topics."""
