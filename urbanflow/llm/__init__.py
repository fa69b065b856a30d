"""Preparing text corpora for language-model training: counting, scanning,
filtering, deduplicating, encoding and packing documents as Spark jobs."""
