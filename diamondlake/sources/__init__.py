"""Readers and writers: landed tables, the weekly download grid, CSV archives, landed batches."""
