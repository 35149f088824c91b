"""Readers and writers for tables, manifests, samplesheets and job state directories."""
