"""Ingestion of labelled images and classification of embeddings from a frozen network."""
