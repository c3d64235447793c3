"""Readers and writers: uploaded delimited files, HTML, Office and PDF-text
table extraction, CSV export and versioned table stores."""
