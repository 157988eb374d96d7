"""Readers: landed tables, the message log as a stream, labelled CSV files and archives."""
