"""Ingestion of source documents into raw tables: download planning, extraction and merging."""
