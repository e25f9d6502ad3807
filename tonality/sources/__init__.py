"""Readers for labelled CSV exports, the stop-word table, and the gzip corpus writer."""
