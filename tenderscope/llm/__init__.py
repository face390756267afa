"""Operators that prepare text for language-model training: deduplication, filtering,
extraction, tokenisation, packing, sharding and vector search, each a Spark job."""
