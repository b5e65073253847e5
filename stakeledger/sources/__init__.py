"""Readers and writers: loaded tables, JSON-line landing files, manifests, markers."""
