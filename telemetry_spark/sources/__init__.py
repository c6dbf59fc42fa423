"""Readers: parquet tables of captured payloads and JSON body decoders."""
