"""Readers, writers and the catalog of the lake's raw, processed and curated zones."""
