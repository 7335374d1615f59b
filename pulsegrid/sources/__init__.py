"""Readers and writers: raw samples, stored window history and the document collection."""
